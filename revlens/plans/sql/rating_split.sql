SELECT user_id, business_id, stars, CASE WHEN CAST(('0x' || substr(md5('42:' || user_id || ':' || business_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side
FROM review
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
