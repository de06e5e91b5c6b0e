WITH u AS (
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
WHERE regexp_full_match(y, '\+?[0-9]+') AND try_cast(y AS INTEGER) IS NOT NULL)
  SELECT 'review_count' AS x, 'review_count' AS y,
         CASE WHEN var_pop(review_count) > 0 AND var_pop(review_count) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(review_count, review_count) / sqrt(var_pop(review_count) * var_pop(review_count)))) END AS r
  FROM u
UNION ALL
  SELECT 'review_count' AS x, 'average_stars' AS y,
         CASE WHEN var_pop(review_count) > 0 AND var_pop(average_stars) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(review_count, average_stars) / sqrt(var_pop(review_count) * var_pop(average_stars)))) END AS r
  FROM u
UNION ALL
  SELECT 'review_count' AS x, 'yelping_for' AS y,
         CASE WHEN var_pop(review_count) > 0 AND var_pop(yelping_for) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(review_count, yelping_for) / sqrt(var_pop(review_count) * var_pop(yelping_for)))) END AS r
  FROM u
UNION ALL
  SELECT 'review_count' AS x, 'friends' AS y,
         CASE WHEN var_pop(review_count) > 0 AND var_pop(friends) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(review_count, friends) / sqrt(var_pop(review_count) * var_pop(friends)))) END AS r
  FROM u
UNION ALL
  SELECT 'average_stars' AS x, 'review_count' AS y,
         CASE WHEN var_pop(average_stars) > 0 AND var_pop(review_count) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(average_stars, review_count) / sqrt(var_pop(average_stars) * var_pop(review_count)))) END AS r
  FROM u
UNION ALL
  SELECT 'average_stars' AS x, 'average_stars' AS y,
         CASE WHEN var_pop(average_stars) > 0 AND var_pop(average_stars) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(average_stars, average_stars) / sqrt(var_pop(average_stars) * var_pop(average_stars)))) END AS r
  FROM u
UNION ALL
  SELECT 'average_stars' AS x, 'yelping_for' AS y,
         CASE WHEN var_pop(average_stars) > 0 AND var_pop(yelping_for) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(average_stars, yelping_for) / sqrt(var_pop(average_stars) * var_pop(yelping_for)))) END AS r
  FROM u
UNION ALL
  SELECT 'average_stars' AS x, 'friends' AS y,
         CASE WHEN var_pop(average_stars) > 0 AND var_pop(friends) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(average_stars, friends) / sqrt(var_pop(average_stars) * var_pop(friends)))) END AS r
  FROM u
UNION ALL
  SELECT 'yelping_for' AS x, 'review_count' AS y,
         CASE WHEN var_pop(yelping_for) > 0 AND var_pop(review_count) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(yelping_for, review_count) / sqrt(var_pop(yelping_for) * var_pop(review_count)))) END AS r
  FROM u
UNION ALL
  SELECT 'yelping_for' AS x, 'average_stars' AS y,
         CASE WHEN var_pop(yelping_for) > 0 AND var_pop(average_stars) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(yelping_for, average_stars) / sqrt(var_pop(yelping_for) * var_pop(average_stars)))) END AS r
  FROM u
UNION ALL
  SELECT 'yelping_for' AS x, 'yelping_for' AS y,
         CASE WHEN var_pop(yelping_for) > 0 AND var_pop(yelping_for) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(yelping_for, yelping_for) / sqrt(var_pop(yelping_for) * var_pop(yelping_for)))) END AS r
  FROM u
UNION ALL
  SELECT 'yelping_for' AS x, 'friends' AS y,
         CASE WHEN var_pop(yelping_for) > 0 AND var_pop(friends) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(yelping_for, friends) / sqrt(var_pop(yelping_for) * var_pop(friends)))) END AS r
  FROM u
UNION ALL
  SELECT 'friends' AS x, 'review_count' AS y,
         CASE WHEN var_pop(friends) > 0 AND var_pop(review_count) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(friends, review_count) / sqrt(var_pop(friends) * var_pop(review_count)))) END AS r
  FROM u
UNION ALL
  SELECT 'friends' AS x, 'average_stars' AS y,
         CASE WHEN var_pop(friends) > 0 AND var_pop(average_stars) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(friends, average_stars) / sqrt(var_pop(friends) * var_pop(average_stars)))) END AS r
  FROM u
UNION ALL
  SELECT 'friends' AS x, 'yelping_for' AS y,
         CASE WHEN var_pop(friends) > 0 AND var_pop(yelping_for) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(friends, yelping_for) / sqrt(var_pop(friends) * var_pop(yelping_for)))) END AS r
  FROM u
UNION ALL
  SELECT 'friends' AS x, 'friends' AS y,
         CASE WHEN var_pop(friends) > 0 AND var_pop(friends) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(friends, friends) / sqrt(var_pop(friends) * var_pop(friends)))) END AS r
  FROM u
