-- Daily changes of the cumulative counts per place and valid report date.
WITH v AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS date)
  FROM caso
), p AS (
  SELECT state, city_ibge_code, date, max(confirmed) AS confirmed, max(deaths) AS deaths
  FROM v WHERE date IS NOT NULL GROUP BY ALL
)
SELECT state, city_ibge_code, date, confirmed, deaths,
       CASE WHEN lag(date) OVER w IS NULL THEN confirmed ELSE confirmed - lag(confirmed) OVER w END AS new_confirmed,
       CASE WHEN lag(date) OVER w IS NULL THEN deaths ELSE deaths - lag(deaths) OVER w END AS new_deaths
FROM p WINDOW w AS (PARTITION BY state, city_ibge_code ORDER BY date)
