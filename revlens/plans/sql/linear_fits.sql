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
ORDER BY c.checkins DESC NULLS LAST, r.positive_reviews DESC),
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
m AS (
  SELECT 'positive_reviews' AS x, 'checkins' AS y, regr_count(checkins, positive_reviews) AS n, regr_avgx(checkins, positive_reviews) AS mean_x,
         regr_avgy(checkins, positive_reviews) AS mean_y, regr_sxx(checkins, positive_reviews) AS sxx, regr_syy(checkins, positive_reviews) AS syy,
         regr_sxy(checkins, positive_reviews) AS sxy,
         min(CASE WHEN checkins IS NOT NULL THEN positive_reviews END) AS min_x, max(CASE WHEN checkins IS NOT NULL THEN positive_reviews END) AS max_x
  FROM t
UNION ALL
  SELECT 'review_count' AS x, 'average_stars' AS y, regr_count(average_stars, review_count) AS n, regr_avgx(average_stars, review_count) AS mean_x,
         regr_avgy(average_stars, review_count) AS mean_y, regr_sxx(average_stars, review_count) AS sxx, regr_syy(average_stars, review_count) AS syy,
         regr_sxy(average_stars, review_count) AS sxy,
         min(CASE WHEN average_stars IS NOT NULL THEN review_count END) AS min_x, max(CASE WHEN average_stars IS NOT NULL THEN review_count END) AS max_x
  FROM u
UNION ALL
  SELECT 'review_count' AS x, 'yelping_for' AS y, regr_count(yelping_for, review_count) AS n, regr_avgx(yelping_for, review_count) AS mean_x,
         regr_avgy(yelping_for, review_count) AS mean_y, regr_sxx(yelping_for, review_count) AS sxx, regr_syy(yelping_for, review_count) AS syy,
         regr_sxy(yelping_for, review_count) AS sxy,
         min(CASE WHEN yelping_for IS NOT NULL THEN review_count END) AS min_x, max(CASE WHEN yelping_for IS NOT NULL THEN review_count END) AS max_x
  FROM u
UNION ALL
  SELECT 'review_count' AS x, 'friends' AS y, regr_count(friends, review_count) AS n, regr_avgx(friends, review_count) AS mean_x,
         regr_avgy(friends, review_count) AS mean_y, regr_sxx(friends, review_count) AS sxx, regr_syy(friends, review_count) AS syy,
         regr_sxy(friends, review_count) AS sxy,
         min(CASE WHEN friends IS NOT NULL THEN review_count END) AS min_x, max(CASE WHEN friends IS NOT NULL THEN review_count END) AS max_x
  FROM u
UNION ALL
  SELECT 'average_stars' AS x, 'yelping_for' AS y, regr_count(yelping_for, average_stars) AS n, regr_avgx(yelping_for, average_stars) AS mean_x,
         regr_avgy(yelping_for, average_stars) AS mean_y, regr_sxx(yelping_for, average_stars) AS sxx, regr_syy(yelping_for, average_stars) AS syy,
         regr_sxy(yelping_for, average_stars) AS sxy,
         min(CASE WHEN yelping_for IS NOT NULL THEN average_stars END) AS min_x, max(CASE WHEN yelping_for IS NOT NULL THEN average_stars END) AS max_x
  FROM u
UNION ALL
  SELECT 'average_stars' AS x, 'friends' AS y, regr_count(friends, average_stars) AS n, regr_avgx(friends, average_stars) AS mean_x,
         regr_avgy(friends, average_stars) AS mean_y, regr_sxx(friends, average_stars) AS sxx, regr_syy(friends, average_stars) AS syy,
         regr_sxy(friends, average_stars) AS sxy,
         min(CASE WHEN friends IS NOT NULL THEN average_stars END) AS min_x, max(CASE WHEN friends IS NOT NULL THEN average_stars END) AS max_x
  FROM u
UNION ALL
  SELECT 'friends' AS x, 'yelping_for' AS y, regr_count(yelping_for, friends) AS n, regr_avgx(yelping_for, friends) AS mean_x,
         regr_avgy(yelping_for, friends) AS mean_y, regr_sxx(yelping_for, friends) AS sxx, regr_syy(yelping_for, friends) AS syy,
         regr_sxy(yelping_for, friends) AS sxy,
         min(CASE WHEN yelping_for IS NOT NULL THEN friends END) AS min_x, max(CASE WHEN yelping_for IS NOT NULL THEN friends END) AS max_x
  FROM u)
SELECT x, y, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       mean_y - (CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END) * mean_x AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM m
