SELECT b.name, b.city, b.is_open, b.review_count, b.stars, CAST(CASE WHEN regexp_replace(c.date, ',+$', '') = '' AND c.date <> '' THEN 0 ELSE length(regexp_replace(c.date, ',+$', '')) - length(replace(regexp_replace(c.date, ',+$', ''), ',', '')) + 1 END AS BIGINT) AS checkin_count
FROM business b JOIN checkin c ON b.business_id = c.business_id
WHERE b.name IS NOT NULL AND b.city IS NOT NULL AND b.is_open IS NOT NULL
  AND b.review_count IS NOT NULL AND b.stars IS NOT NULL AND c.date IS NOT NULL
ORDER BY checkin_count DESC
