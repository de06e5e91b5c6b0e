SELECT 'business' AS "table", count(*) AS rows, count(*) FILTER (business_id LIKE '%A') AS rejected FROM business
UNION ALL
SELECT 'checkin' AS "table", count(*) AS rows, count(*) FILTER (business_id LIKE '%A') AS rejected FROM checkin
UNION ALL
SELECT 'review' AS "table", count(*) AS rows, count(*) FILTER (review_id LIKE '%A') AS rejected FROM review
UNION ALL
SELECT 'reviewer' AS "table", count(*) AS rows, count(*) FILTER (user_id LIKE '%A') AS rejected FROM reviewer
