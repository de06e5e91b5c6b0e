WITH t AS (
WITH r AS (
SELECT business_id, count(*) AS positive_reviews
FROM review
WHERE stars > 3 AND review_id IS NOT NULL AND business_id IS NOT NULL AND date IS NOT NULL
  AND (regexp_full_match(split_part(date, ' ', 1), '\d{4}-\d{2}-\d{2}') AND try_cast(split_part(date, ' ', 1) AS DATE) + INTERVAL 13 MONTH > DATE '2024-07-01')
GROUP BY business_id
HAVING count(*) > 50),
c AS (
SELECT business_id, checkins FROM (
  SELECT business_id,
         CAST(len(list_filter(string_split(date, ','),
              lambda p: coalesce((regexp_full_match(split_part(trim(p), ' ', 1), '\d{4}-\d{2}-\d{2}') AND try_cast(split_part(trim(p), ' ', 1) AS DATE) + INTERVAL 12 MONTH > DATE '2024-07-01'), false))) AS BIGINT) AS checkins
  FROM checkin WHERE business_id IS NOT NULL AND date IS NOT NULL)
WHERE checkins > 5)
SELECT b.business_id, b.name, b.city, r.positive_reviews, c.checkins
FROM r
LEFT JOIN c ON r.business_id = c.business_id
LEFT JOIN business b ON r.business_id = b.business_id
ORDER BY c.checkins DESC NULLS LAST, r.positive_reviews DESC)
SELECT business_id, name, city, positive_reviews,
       coalesce(CAST(checkins AS DOUBLE), (SELECT avg(checkins) FROM t)) AS checkins
FROM t
