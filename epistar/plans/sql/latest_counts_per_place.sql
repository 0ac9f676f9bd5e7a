-- Counts of each place's latest valid report date.
WITH v AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS date)
  FROM caso
), p AS (
  SELECT state, city_ibge_code, date, max(confirmed) AS c, max(deaths) AS d, min(city) AS city, count(*) AS n
  FROM v WHERE date IS NOT NULL GROUP BY ALL
), l AS (
  SELECT *, row_number() OVER (PARTITION BY state, city_ibge_code ORDER BY date DESC) AS rn FROM p
)
SELECT state, city_ibge_code, city, date AS last_date, c AS confirmed, d AS deaths, n AS report_rows
FROM l WHERE rn = 1
