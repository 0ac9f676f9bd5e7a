-- Case facts with the smallest matching location key and the number of distinct keys.
WITH f AS (
  SELECT date AS date_key, state, city, place_type,
         CAST(sum(confirmed) AS BIGINT) AS total_confirmed, CAST(sum(deaths) AS BIGINT) AS total_deaths,
         CAST(sum(estimated_population_2019) AS BIGINT) AS estimated_population_2019,
         CAST(sum(estimated_population) AS BIGINT) AS estimated_population,
         sum(confirmed_per_100k_inhabitants) AS confirmed_per_100k_inhabitants
  FROM caso GROUP BY date, state, city, place_type
), l AS (
  SELECT state, city, place_type, min(city_ibge_code) AS location_key,
         count(DISTINCT city_ibge_code) AS keys
  FROM caso GROUP BY state, city, place_type
)
SELECT f.*, l.location_key, coalesce(l.keys, 0) AS keys
FROM f LEFT JOIN l ON f.state IS NOT DISTINCT FROM l.state AND f.city IS NOT DISTINCT FROM l.city
                  AND f.place_type IS NOT DISTINCT FROM l.place_type
