SELECT user_id, review_count, average_stars,
       CASE WHEN regexp_full_match(yelping_since, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(yelping_since, '%Y-%m-%d %H:%M:%S') END AS yelping_since_time,
       CASE WHEN friends IS NULL THEN NULL
            WHEN friends = 'None' THEN CAST([] AS VARCHAR[])
            ELSE list_filter(list_transform(string_split(friends, ','), lambda x: trim(x)), lambda x: x <> '')
       END AS friend_ids
FROM reviewer
