WITH w AS (
  SELECT lower(unnest(CASE WHEN text = '' OR (regexp_matches(text, '^[^A-Za-z0-9_]') AND regexp_matches(text, '[A-Za-z0-9_]')) THEN list_prepend('', regexp_extract_all(text, '[A-Za-z0-9_]+')) ELSE regexp_extract_all(text, '[A-Za-z0-9_]+') END)) AS word
  FROM review WHERE stars <= 3 AND text IS NOT NULL)
SELECT word, count(*) AS count
FROM w
WHERE word NOT IN ({{STOP_WORDS}})
GROUP BY word
ORDER BY count DESC, word ASC
LIMIT 100
