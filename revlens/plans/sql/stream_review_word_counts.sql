WITH w AS (
  SELECT CASE WHEN stars > 3 THEN 'positive' ELSE 'negative' END AS sentiment, lower(unnest(CASE WHEN text = '' OR (regexp_matches(text, '^[^A-Za-z0-9_]') AND regexp_matches(text, '[A-Za-z0-9_]')) THEN list_prepend('', regexp_extract_all(text, '[A-Za-z0-9_]+')) ELSE regexp_extract_all(text, '[A-Za-z0-9_]+') END)) AS word
  FROM review WHERE stars IS NOT NULL AND text IS NOT NULL)
SELECT sentiment, word, count(*) AS count
FROM w
WHERE word NOT IN ({{STOP_WORDS}})
GROUP BY sentiment, word
