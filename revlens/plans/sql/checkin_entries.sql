SELECT business_id, checkin_time FROM (
  SELECT business_id, CASE WHEN regexp_full_match(trim(p), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(p), '%Y-%m-%d %H:%M:%S') END AS checkin_time
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS p
        FROM checkin WHERE business_id IS NOT NULL AND date IS NOT NULL))
WHERE checkin_time IS NOT NULL
