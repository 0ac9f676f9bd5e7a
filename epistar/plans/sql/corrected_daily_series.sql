-- Cumulative counts lowered to the smallest later one, and their daily changes.
WITH c AS (
  SELECT a.state, a.city_ibge_code, a.date, a.last_available_confirmed AS rc, a.last_available_deaths AS rd,
         min(last_available_confirmed) OVER w AS confirmed, min(last_available_deaths) OVER w AS deaths
  FROM caso_full a
  WINDOW w AS (PARTITION BY state, city_ibge_code ORDER BY date RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT state, city_ibge_code, date, confirmed, deaths,
       confirmed - coalesce(lag(confirmed) OVER p, 0) AS new_confirmed,
       deaths - coalesce(lag(deaths) OVER p, 0) AS new_deaths,
       confirmed <> rc OR deaths <> rd AS restated
FROM c WINDOW p AS (PARTITION BY state, city_ibge_code ORDER BY date)
