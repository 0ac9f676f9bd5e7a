-- Day with most new cases per state, earliest on ties.
WITH d AS (
  SELECT state, date, CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed,
         CAST(sum(new_deaths) AS BIGINT) AS new_deaths
  FROM caso_full WHERE place_type = 'city' GROUP BY state, date
), m AS (SELECT state, max(new_confirmed) AS peak FROM d GROUP BY state)
SELECT d.state, min(d.date) AS peak_date, max(m.peak) AS peak_new_confirmed, count(*) AS days_at_peak
FROM d JOIN m ON d.state = m.state AND d.new_confirmed = m.peak GROUP BY d.state
