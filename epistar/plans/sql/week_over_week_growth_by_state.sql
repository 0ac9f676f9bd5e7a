-- Weekly new cases per state and growth against the previous week present.
WITH w AS (
  SELECT state, epidemiological_week, CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed
  FROM caso_full WHERE place_type = 'city' GROUP BY state, epidemiological_week
), l AS (
  SELECT *, lag(epidemiological_week) OVER p AS previous_week, lag(new_confirmed) OVER p AS previous_confirmed
  FROM w WINDOW p AS (PARTITION BY state ORDER BY epidemiological_week)
)
SELECT state, epidemiological_week, new_confirmed, previous_week, previous_confirmed,
       CASE WHEN previous_confirmed > 0 THEN CAST(new_confirmed AS DOUBLE) / previous_confirmed - 1 END AS growth
FROM l
