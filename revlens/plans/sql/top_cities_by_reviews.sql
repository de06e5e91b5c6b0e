SELECT city, CAST(sum(review_count) AS BIGINT) AS review_count
FROM business
WHERE city IS NOT NULL AND city <> ''
GROUP BY city
ORDER BY review_count DESC NULLS LAST, city ASC
LIMIT 10
