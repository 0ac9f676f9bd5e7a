-- Mean daily new cases per state and weekday, relative to the state's weekday means.
WITH d AS (
  SELECT state, date, CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed,
         CAST(sum(new_deaths) AS BIGINT) AS new_deaths
  FROM caso_full WHERE place_type = 'city' GROUP BY state, date
), w AS (
  SELECT state, strftime(date, '%a') AS weekday, count(*) AS days, avg(new_confirmed) AS avg_new_confirmed
  FROM d GROUP BY state, strftime(date, '%a')
)
SELECT state, weekday, days, avg_new_confirmed,
       CASE WHEN avg(avg_new_confirmed) OVER (PARTITION BY state) <> 0
            THEN avg_new_confirmed / avg(avg_new_confirmed) OVER (PARTITION BY state) END AS share
FROM w
