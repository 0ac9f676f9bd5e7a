-- Dense rank of states by daily new cases.
WITH d AS (
  SELECT state, date, CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed,
         CAST(sum(new_deaths) AS BIGINT) AS new_deaths
  FROM caso_full WHERE place_type = 'city' GROUP BY state, date
)
SELECT date, state, new_confirmed,
       CAST(dense_rank() OVER (PARTITION BY date ORDER BY new_confirmed DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY date) AS INTEGER) AS states
FROM d
