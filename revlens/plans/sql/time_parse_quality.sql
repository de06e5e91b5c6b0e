WITH p AS (
  SELECT trim(unnest(string_split(date, ','))) AS piece
  FROM checkin WHERE business_id IS NOT NULL AND date IS NOT NULL)
SELECT 'review.date' AS source, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                           AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS unparsed
FROM review
UNION ALL
SELECT 'reviewer.yelping_since', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(yelping_since, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                           AND try_strptime(yelping_since, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
FROM reviewer
UNION ALL
SELECT 'checkin.date', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(piece, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                           AND try_strptime(piece, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
FROM p WHERE piece <> ''
