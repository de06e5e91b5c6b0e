WITH l AS (SELECT CASE WHEN stars > 3 THEN 1.0 ELSE 0.0 END::DOUBLE AS positive FROM review)
SELECT positive, count(*) AS count FROM l GROUP BY positive
UNION ALL
SELECT NULL, count(*) FROM l
