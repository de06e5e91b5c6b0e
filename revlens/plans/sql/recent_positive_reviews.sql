SELECT business_id, count(*) AS positive_reviews
FROM review
WHERE stars > 3 AND review_id IS NOT NULL AND business_id IS NOT NULL AND date IS NOT NULL
  AND (regexp_full_match(split_part(date, ' ', 1), '\d{4}-\d{2}-\d{2}') AND try_cast(split_part(date, ' ', 1) AS DATE) + INTERVAL 13 MONTH > DATE '2024-07-01')
GROUP BY business_id
HAVING count(*) > 50
