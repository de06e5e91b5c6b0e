WITH members AS (SELECT user_id, review_count, average_stars,
       CASE WHEN regexp_full_match(yelping_since, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(yelping_since, '%Y-%m-%d %H:%M:%S') END AS yelping_since_time,
       CASE WHEN friends IS NULL THEN NULL
            WHEN friends = 'None' THEN CAST([] AS VARCHAR[])
            ELSE list_filter(list_transform(string_split(friends, ','), lambda x: trim(x)), lambda x: x <> '')
       END AS friend_ids
FROM reviewer),
links AS (SELECT DISTINCT user_id, friend_id FROM (SELECT user_id, unnest(friend_ids) AS friend_id FROM members) WHERE user_id <> friend_id),
likes AS (SELECT DISTINCT user_id AS friend_id, business_id FROM review WHERE stars > 3 AND business_id IS NOT NULL),
counts AS (SELECT user_id, business_id, count(*) AS friends FROM links JOIN likes USING (friend_id) GROUP BY ALL),
fresh AS (SELECT * FROM counts c WHERE NOT EXISTS (SELECT 1 FROM review r WHERE r.user_id = c.user_id AND r.business_id = c.business_id)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY friends DESC, business_id) AS INTEGER) AS rank FROM fresh)
SELECT user_id, rank, business_id, friends FROM ranked WHERE rank <= 10
