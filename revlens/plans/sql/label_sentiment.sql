SELECT review_id, stars, CASE WHEN stars > 3 THEN 1.0 ELSE 0.0 END::DOUBLE AS positive
FROM review
