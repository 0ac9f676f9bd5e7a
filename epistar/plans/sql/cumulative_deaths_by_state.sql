-- Running total of daily new deaths per state.
WITH d AS (
  SELECT state, date, CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed,
         CAST(sum(new_deaths) AS BIGINT) AS new_deaths
  FROM caso_full WHERE place_type = 'city' GROUP BY state, date
)
SELECT state, date, new_deaths,
       CAST(sum(new_deaths) OVER (PARTITION BY state ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_deaths
FROM d
