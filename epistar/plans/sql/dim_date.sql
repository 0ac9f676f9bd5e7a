-- Date dimension over the dates of cleaned bulletins and case reports.
WITH d AS (
  SELECT CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(t AS DATE) END AS date
  FROM (SELECT regexp_replace(col0, '^\s+|\s+$', '', 'g') AS t FROM boletim WHERE col0 <> 'date')
  UNION
  SELECT CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(t AS DATE) END AS date
  FROM (SELECT regexp_replace(date, '^\s+|\s+$', '', 'g') AS t FROM caso)
)
SELECT date, date AS date_key,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, strftime(date, '%a') AS weekday
FROM d
