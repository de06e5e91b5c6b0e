SELECT is_open, count(*) AS count
FROM business
GROUP BY is_open
