-- Every calendar day between the earliest and latest valid date of three feeds.
WITH seen AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(col0, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(col0, '^\s+|\s+$', '', 'g') AS DATE) END AS d FROM boletim WHERE col0 <> 'date'
  UNION SELECT CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END FROM caso
  UNION SELECT CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END FROM obito_cartorio
), cal AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date
  FROM seen HAVING min(d) IS NOT NULL
)
SELECT date, date AS date_key, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, strftime(date, '%a') AS weekday,
       date IN (SELECT d FROM seen WHERE d IS NOT NULL) AS has_data
FROM cal
