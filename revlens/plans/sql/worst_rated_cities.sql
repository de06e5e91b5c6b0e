SELECT city, stars, review_count FROM (
  SELECT city, avg(stars) AS stars, avg(review_count) AS review_count
  FROM business
  WHERE city IS NOT NULL AND city <> ''
  GROUP BY city)
WHERE stars IS NOT NULL
ORDER BY stars ASC, review_count DESC NULLS LAST, city ASC
LIMIT 10
