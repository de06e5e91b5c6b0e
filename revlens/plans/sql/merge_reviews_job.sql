SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars, review_time, text
FROM (SELECT review_id, user_id, business_id, stars,
       CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS review_time,
       text
FROM review)
WHERE business_id IS NOT NULL AND stars IS NOT NULL AND review_time IS NOT NULL
