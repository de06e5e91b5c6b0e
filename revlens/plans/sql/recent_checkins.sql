SELECT business_id, checkins FROM (
  SELECT business_id,
         CAST(len(list_filter(string_split(date, ','),
              lambda p: coalesce((regexp_full_match(split_part(trim(p), ' ', 1), '\d{4}-\d{2}-\d{2}') AND try_cast(split_part(trim(p), ' ', 1) AS DATE) + INTERVAL 12 MONTH > DATE '2024-07-01'), false))) AS BIGINT) AS checkins
  FROM checkin WHERE business_id IS NOT NULL AND date IS NOT NULL)
WHERE checkins > 5
