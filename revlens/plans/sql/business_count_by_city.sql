SELECT city, count(*) AS count
FROM business
GROUP BY city
ORDER BY count DESC
