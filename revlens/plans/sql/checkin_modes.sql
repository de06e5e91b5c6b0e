WITH e AS (
SELECT business_id, checkin_time FROM (
  SELECT business_id, CASE WHEN regexp_full_match(trim(p), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(p), '%Y-%m-%d %H:%M:%S') END AS checkin_time
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS p
        FROM checkin WHERE business_id IS NOT NULL AND date IS NOT NULL))
WHERE checkin_time IS NOT NULL),
m_year AS (
  SELECT business_id, v AS year FROM (
    SELECT business_id, v, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, v ASC) AS rn
    FROM (SELECT business_id, CAST(year(checkin_time) AS INTEGER) AS v, count(*) AS n FROM e GROUP BY ALL))
  WHERE rn = 1),
m_month AS (
  SELECT business_id, v AS month FROM (
    SELECT business_id, v, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, v ASC) AS rn
    FROM (SELECT business_id, CAST(month(checkin_time) AS INTEGER) AS v, count(*) AS n FROM e GROUP BY ALL))
  WHERE rn = 1),
m_day AS (
  SELECT business_id, v AS day FROM (
    SELECT business_id, v, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, v ASC) AS rn
    FROM (SELECT business_id, CAST(day(checkin_time) AS INTEGER) AS v, count(*) AS n FROM e GROUP BY ALL))
  WHERE rn = 1),
m_hour AS (
  SELECT business_id, v AS hour FROM (
    SELECT business_id, v, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, v ASC) AS rn
    FROM (SELECT business_id, CAST(hour(checkin_time) AS INTEGER) AS v, count(*) AS n FROM e GROUP BY ALL))
  WHERE rn = 1)
SELECT b.business_id, b.city, m_year.year, m_month.month, m_day.day, m_hour.hour
FROM m_year
JOIN m_month USING (business_id)
JOIN m_day USING (business_id)
JOIN m_hour USING (business_id)
LEFT JOIN business b ON m_year.business_id = b.business_id
