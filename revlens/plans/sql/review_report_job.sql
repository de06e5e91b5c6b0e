WITH r0 AS (
SELECT name, city, stars, review_count
FROM business
ORDER BY stars DESC NULLS LAST, review_count DESC NULLS LAST),
r1 AS (
SELECT city, count(*) AS count
FROM business
GROUP BY city
ORDER BY count DESC),
r2 AS (
SELECT is_open, count(*) AS count
FROM business
GROUP BY is_open),
r3 AS (
SELECT b.name, b.city, b.is_open, b.review_count, b.stars, CAST(CASE WHEN regexp_replace(c.date, ',+$', '') = '' AND c.date <> '' THEN 0 ELSE length(regexp_replace(c.date, ',+$', '')) - length(replace(regexp_replace(c.date, ',+$', ''), ',', '')) + 1 END AS BIGINT) AS checkin_count
FROM business b JOIN checkin c ON b.business_id = c.business_id
WHERE b.name IS NOT NULL AND b.city IS NOT NULL AND b.is_open IS NOT NULL
  AND b.review_count IS NOT NULL AND b.stars IS NOT NULL AND c.date IS NOT NULL
ORDER BY checkin_count DESC),
r4 AS (
WITH w AS (
  SELECT lower(unnest(CASE WHEN text = '' OR (regexp_matches(text, '^[^A-Za-z0-9_]') AND regexp_matches(text, '[A-Za-z0-9_]')) THEN list_prepend('', regexp_extract_all(text, '[A-Za-z0-9_]+')) ELSE regexp_extract_all(text, '[A-Za-z0-9_]+') END)) AS word
  FROM review WHERE stars > 3 AND text IS NOT NULL)
SELECT word, count(*) AS count
FROM w
WHERE word NOT IN ({{STOP_WORDS}})
GROUP BY word
ORDER BY count DESC, word ASC
LIMIT 100),
r5 AS (
WITH w AS (
  SELECT lower(unnest(CASE WHEN text = '' OR (regexp_matches(text, '^[^A-Za-z0-9_]') AND regexp_matches(text, '[A-Za-z0-9_]')) THEN list_prepend('', regexp_extract_all(text, '[A-Za-z0-9_]+')) ELSE regexp_extract_all(text, '[A-Za-z0-9_]+') END)) AS word
  FROM review WHERE stars <= 3 AND text IS NOT NULL)
SELECT word, count(*) AS count
FROM w
WHERE word NOT IN ({{STOP_WORDS}})
GROUP BY word
ORDER BY count DESC, word ASC
LIMIT 100),
r6 AS (
WITH k AS (
  SELECT user_id, review_count, average_stars, friends,
         split_part(split_part(yelping_since, ' ', 1), '-', 1) AS y
  FROM reviewer
  WHERE user_id IS NOT NULL AND review_count IS NOT NULL AND average_stars IS NOT NULL
    AND yelping_since IS NOT NULL AND friends IS NOT NULL)
SELECT user_id, review_count, average_stars,
       CAST(2024 - try_cast(y AS INTEGER) AS INTEGER) AS yelping_for,
       CAST(CASE WHEN regexp_replace(friends, ',+$', '') = '' AND friends <> '' THEN 0 ELSE length(regexp_replace(friends, ',+$', '')) - length(replace(regexp_replace(friends, ',+$', ''), ',', '')) + 1 END AS BIGINT) AS friends
FROM k
WHERE regexp_full_match(y, '\+?[0-9]+') AND try_cast(y AS INTEGER) IS NOT NULL),
r7 AS (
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
ORDER BY c.checkins DESC NULLS LAST, r.positive_reviews DESC),
r8 AS (
WITH e AS (
SELECT business_id, checkin_time FROM (
  SELECT business_id, CASE WHEN regexp_full_match(trim(p), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(p), '%Y-%m-%d %H:%M:%S') END AS checkin_time
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS p
        FROM checkin WHERE business_id IS NOT NULL AND date IS NOT NULL))
WHERE checkin_time IS NOT NULL),
m_year AS (
  SELECT business_id, v AS year FROM (
    SELECT business_id, v, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, v ASC) AS rn
    FROM (SELECT business_id, CAST(year(checkin_time) AS INTEGER) AS v, count(*) AS n FROM e GROUP BY ALL))
  WHERE rn = 1),
m_month AS (
  SELECT business_id, v AS month FROM (
    SELECT business_id, v, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, v ASC) AS rn
    FROM (SELECT business_id, CAST(month(checkin_time) AS INTEGER) AS v, count(*) AS n FROM e GROUP BY ALL))
  WHERE rn = 1),
m_day AS (
  SELECT business_id, v AS day FROM (
    SELECT business_id, v, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, v ASC) AS rn
    FROM (SELECT business_id, CAST(day(checkin_time) AS INTEGER) AS v, count(*) AS n FROM e GROUP BY ALL))
  WHERE rn = 1),
m_hour AS (
  SELECT business_id, v AS hour FROM (
    SELECT business_id, v, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, v ASC) AS rn
    FROM (SELECT business_id, CAST(hour(checkin_time) AS INTEGER) AS v, count(*) AS n FROM e GROUP BY ALL))
  WHERE rn = 1)
SELECT b.business_id, b.city, m_year.year, m_month.month, m_day.day, m_hour.hour
FROM m_year
JOIN m_month USING (business_id)
JOIN m_day USING (business_id)
JOIN m_hour USING (business_id)
LEFT JOIN business b ON m_year.business_id = b.business_id)
SELECT 'businessByReviews' AS report, CAST(count(*) AS BIGINT) AS rows FROM r0
UNION ALL
SELECT 'businessByCity' AS report, CAST(count(*) AS BIGINT) AS rows FROM r1
UNION ALL
SELECT 'businessByIsOpen' AS report, CAST(count(*) AS BIGINT) AS rows FROM r2
UNION ALL
SELECT 'businessCheckins' AS report, CAST(count(*) AS BIGINT) AS rows FROM r3
UNION ALL
SELECT 'topReviews' AS report, CAST(count(*) AS BIGINT) AS rows FROM r4
UNION ALL
SELECT 'worstReviews' AS report, CAST(count(*) AS BIGINT) AS rows FROM r5
UNION ALL
SELECT 'userDetails' AS report, CAST(count(*) AS BIGINT) AS rows FROM r6
UNION ALL
SELECT 'trendingBusiness' AS report, CAST(count(*) AS BIGINT) AS rows FROM r7
UNION ALL
SELECT 'checkinStats' AS report, CAST(count(*) AS BIGINT) AS rows FROM r8
