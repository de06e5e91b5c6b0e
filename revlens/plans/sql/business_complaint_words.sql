WITH w AS (
  SELECT business_id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS word
  FROM review WHERE stars <= 3 AND text IS NOT NULL AND business_id IS NOT NULL),
c AS (SELECT business_id, word, count(*) AS count FROM w WHERE word NOT IN ({{STOP_WORDS}}) GROUP BY ALL),
e AS (SELECT *, CAST(sum(count) OVER (PARTITION BY business_id) AS DOUBLE) * CAST(sum(count) OVER (PARTITION BY word) AS DOUBLE)
             / CAST(sum(count) OVER () AS DOUBLE) AS expected FROM c),
s AS (SELECT *, round(count * ln(count / expected), 6) AS weight FROM e),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY weight DESC, word) AS INTEGER) AS rank FROM s WHERE weight > 0)
SELECT business_id, rank, word, count, expected, weight FROM r WHERE rank <= 10
