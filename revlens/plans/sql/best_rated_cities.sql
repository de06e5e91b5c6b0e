SELECT city, avg(stars) AS stars, avg(review_count) AS review_count
FROM business
WHERE city IS NOT NULL AND city <> ''
GROUP BY city
ORDER BY stars DESC NULLS LAST, review_count DESC NULLS LAST, city ASC
LIMIT 10
