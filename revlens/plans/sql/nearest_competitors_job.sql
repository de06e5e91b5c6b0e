WITH one AS (SELECT DISTINCT ON (business_id) business_id, stars, radians(latitude) AS lat, radians(longitude) AS lon,
       list_filter(list_transform(string_split(categories, ','), lambda x: trim(x)), lambda x: x <> '') AS categories
FROM business WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (SELECT a.business_id, b.business_id AS competitor_id, a.stars, b.stars AS competitor_stars,
       round(2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))), 3) AS km
FROM one a JOIN one b ON a.business_id <> b.business_id AND list_has_any(a.categories, b.categories)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY km, competitor_id) AS INTEGER) AS rank FROM pairs)
SELECT business_id, rank, competitor_id, km, stars, competitor_stars FROM ranked WHERE rank <= 10
