WITH s AS (
SELECT user_id, business_id, stars, CASE WHEN CAST(('0x' || substr(md5('42:' || user_id || ':' || business_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side
FROM review
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL),
t AS (SELECT * FROM s WHERE side = 'train')
SELECT 'user' AS kind, user_id AS id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS BIGINT) AS idx
FROM t GROUP BY user_id
UNION ALL
SELECT 'business', business_id, CAST(row_number() OVER (ORDER BY count(*) DESC, business_id) - 1 AS BIGINT)
FROM t GROUP BY business_id
