WITH one AS (SELECT DISTINCT ON (business_id) * REPLACE (nullif(trim(city, chr(32) || chr(9) || chr(10) || chr(13)), '') AS city) FROM business),
uses AS (SELECT lower(city) AS place, city AS spelling, count(*) AS n FROM one WHERE city IS NOT NULL GROUP BY ALL),
chosen AS (SELECT DISTINCT ON (place) place, spelling FROM uses ORDER BY place, n DESC, spelling)
SELECT business_id, name, spelling AS city, state, latitude, longitude, stars, review_count, is_open, categories
FROM one LEFT JOIN chosen ON place = lower(city)
