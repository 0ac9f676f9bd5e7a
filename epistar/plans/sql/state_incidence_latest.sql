-- Latest cumulative counts per state, per 100,000 inhabitants, and case fatality.
WITH s AS (
  SELECT state, CAST(sum(last_available_confirmed) AS BIGINT) AS confirmed,
         CAST(sum(last_available_deaths) AS BIGINT) AS deaths, CAST(sum(estimated_population) AS BIGINT) AS population
  FROM caso_full WHERE place_type = 'city' AND is_last GROUP BY state
)
SELECT state, confirmed, deaths, population,
       CASE WHEN population <> 0 THEN CAST(confirmed AS DOUBLE) * 100000 / population END AS confirmed_per_100k,
       CASE WHEN population <> 0 THEN CAST(deaths AS DOUBLE) * 100000 / population END AS deaths_per_100k,
       CASE WHEN confirmed <> 0 THEN CAST(deaths AS DOUBLE) / confirmed END AS case_fatality
FROM s
