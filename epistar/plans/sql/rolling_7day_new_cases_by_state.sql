-- Daily new cases per state with the trailing seven-calendar-day mean.
WITH d AS (
  SELECT state, date, CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed,
         CAST(sum(new_deaths) AS BIGINT) AS new_deaths
  FROM caso_full WHERE place_type = 'city' GROUP BY state, date
)
SELECT state, date, new_confirmed,
       CAST(sum(new_confirmed) OVER (PARTITION BY state ORDER BY date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7day
FROM d
