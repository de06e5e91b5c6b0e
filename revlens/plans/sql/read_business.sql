SELECT business_id, name, city, stars, review_count, is_open
FROM business
