SELECT review_id, CASE WHEN CAST(('0x' || substr(md5('42:' || review_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side
FROM review
