WITH entries AS (SELECT business_id, checkin_time FROM (
  SELECT business_id, CASE WHEN regexp_full_match(trim(p), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(p), '%Y-%m-%d %H:%M:%S') END AS checkin_time
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS p
        FROM checkin WHERE business_id IS NOT NULL AND date IS NOT NULL))
WHERE checkin_time IS NOT NULL),
dated AS (SELECT * FROM (SELECT review_id, user_id, business_id, stars,
       CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS review_time,
       text
FROM review) WHERE business_id IS NOT NULL AND review_time IS NOT NULL),
r AS (SELECT business_id, CAST(date_trunc('month', review_time) AS DATE) AS month, count(*) AS reviews,
             count(*) FILTER (stars > 3) AS positive_reviews, avg(stars) AS mean_stars FROM dated GROUP BY ALL),
c AS (SELECT business_id, CAST(date_trunc('month', checkin_time) AS DATE) AS month, count(*) AS checkins FROM entries GROUP BY ALL)
SELECT business_id, month, coalesce(reviews, 0) AS reviews, coalesce(positive_reviews, 0) AS positive_reviews, mean_stars,
       coalesce(checkins, 0) AS checkins
FROM r FULL JOIN c USING (business_id, month)
