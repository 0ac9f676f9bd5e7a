-- Reporting regularity per place.
WITH v AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS date)
  FROM caso
), d AS (
  SELECT DISTINCT state, city_ibge_code, date FROM v WHERE date IS NOT NULL
), g AS (
  SELECT *, date_diff('day', lag(date) OVER (PARTITION BY state, city_ibge_code ORDER BY date), date) - 1 AS gap FROM d
)
SELECT state, city_ibge_code, min(date) AS first_date, max(date) AS last_date, count(*) AS report_days,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY state, city_ibge_code
