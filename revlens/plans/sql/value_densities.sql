WITH imp AS (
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
FROM t),
u AS (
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
s AS (
  SELECT 'positive_reviews' AS series, CAST(positive_reviews AS DOUBLE) AS value FROM imp UNION ALL
  SELECT 'checkins', checkins FROM imp UNION ALL
  SELECT 'review_count', CAST(review_count AS DOUBLE) FROM u UNION ALL
  SELECT 'average_stars', average_stars FROM u UNION ALL
  SELECT 'friends', CAST(friends AS DOUBLE) FROM u UNION ALL
  SELECT 'yelping_for', CAST(yelping_for AS DOUBLE) FROM u),
v AS (SELECT series, value FROM s WHERE value IS NOT NULL),
st AS (
  SELECT series, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS b, min(value) AS lo, max(value) AS hi
  FROM v GROUP BY series),
ok AS (SELECT * FROM st WHERE n >= 2 AND b > 0),
grid AS (
  SELECT series, n, b, CAST(p AS INTEGER) AS point, (lo - 3 * b) + p * ((hi - lo + 6 * b) / 99) AS x
  FROM ok, range(100) AS r(p)),
dv AS (SELECT series, value, count(*) AS m FROM v GROUP BY series, value)
SELECT grid.series, grid.point, grid.x,
       sum(dv.m * exp(-0.5 * ((grid.x - dv.value) / grid.b) * ((grid.x - dv.value) / grid.b)))
         / (grid.n * grid.b * sqrt(2 * pi())) AS density
FROM grid JOIN dv ON grid.series = dv.series
GROUP BY grid.series, grid.point, grid.x, grid.n, grid.b
