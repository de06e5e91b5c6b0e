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
WHERE regexp_full_match(y, '\+?[0-9]+') AND try_cast(y AS INTEGER) IS NOT NULL
