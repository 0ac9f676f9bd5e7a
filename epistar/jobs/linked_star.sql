-- New cases and deaths per state, place type and month, with registry deaths on the rows of whole states.
WITH reports AS (
  SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, place_type, city_ibge_code, confirmed, deaths,
         CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS day
  FROM caso
), daily AS (
  SELECT state, place_type, city_ibge_code, day, max(confirmed) AS confirmed, max(deaths) AS deaths
  FROM reports WHERE day IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT state, place_type, day,
         confirmed - coalesce(last_value(confirmed IGNORE NULLS) OVER earlier, 0) AS new_confirmed,
         deaths - coalesce(last_value(deaths IGNORE NULLS) OVER earlier, 0) AS new_deaths
  FROM daily
  WINDOW earlier AS (PARTITION BY state, place_type, city_ibge_code ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), registry AS (
  SELECT * REPLACE (upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state),
         CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS day
  FROM obito_cartorio
), latest AS (
  SELECT * FROM registry WHERE day IS NOT NULL
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY state, day)
), cells AS (
  SELECT state, day, max(deaths_covid19) AS covid19, max(deaths_indeterminate_2020) AS a, max(deaths_respiratory_failure_2020) AS b,
         max(deaths_others_2020) AS c, max(deaths_pneumonia_2020) AS d, max(deaths_septicemia_2020) AS e, max(deaths_sars_2020) AS f
  FROM latest GROUP BY state, day
), facts AS (
  SELECT state, place_type, day, new_confirmed, new_deaths, NULL AS covid19, NULL AS other FROM changes
  UNION ALL
  SELECT state, 'state', day, NULL, NULL, covid19, list_sum([a, b, c, d, e, f]) FROM cells
)
SELECT state, place_type, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CAST(sum(covid19) AS BIGINT) AS covid19_deaths, CAST(sum(other) AS BIGINT) AS other_deaths
FROM facts GROUP BY ALL
