WITH t AS (SELECT review_id, list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[^a-z0-9]+'), lambda t: length(t) >= 4) AS tokens FROM review)
SELECT review_id, tokens, list_filter(tokens, lambda w: lower(w) NOT IN ({{STOP_WORDS}})) AS filtered
FROM t
