WITH g AS (
  SELECT is_open, count(*) AS businesses FROM business WHERE is_open IN (0, 1) GROUP BY is_open)
SELECT CASE WHEN is_open = 0 THEN 'closed' ELSE 'open' END AS status, businesses,
       CAST(round(CAST(businesses AS DECIMAL(20, 0)) * 100 / (SELECT sum(businesses) FROM g), 1) AS DOUBLE) AS percent
FROM g
