WITH likes AS (SELECT DISTINCT user_id, business_id FROM review WHERE stars > 3 AND business_id IS NOT NULL),
fans AS (SELECT business_id, count(*) AS n FROM likes GROUP BY ALL),
pairs AS (SELECT a.business_id, b.business_id AS similar_id, count(*) AS common
FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL),
scored AS (SELECT p.business_id, similar_id, common, round(common / sqrt(f.n * g.n), 6) AS similarity
FROM pairs p JOIN fans f ON f.business_id = p.business_id JOIN fans g ON g.business_id = similar_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, common DESC, similar_id) AS INTEGER) AS rank FROM scored)
SELECT business_id, rank, similar_id, common, similarity FROM ranked WHERE rank <= 10
