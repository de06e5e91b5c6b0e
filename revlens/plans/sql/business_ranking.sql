SELECT name, city, stars, review_count
FROM business
ORDER BY stars DESC NULLS LAST, review_count DESC NULLS LAST
