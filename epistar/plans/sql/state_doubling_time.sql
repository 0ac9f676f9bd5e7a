-- Days each state's cumulative confirmed cases took to double (brute-force pairing).
WITH d AS (
  SELECT state, date, CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed,
         CAST(sum(new_deaths) AS BIGINT) AS new_deaths
  FROM caso_full WHERE place_type = 'city' GROUP BY state, date
), c AS (
  SELECT state, date, CAST(sum(new_confirmed) OVER (PARTITION BY state ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative
  FROM d
), h AS (
  SELECT a.state, a.date, max(b.date) AS half_date
  FROM c a JOIN c b ON a.state = b.state AND b.date < a.date AND 2 * b.cumulative <= a.cumulative
  WHERE a.cumulative > 0 GROUP BY a.state, a.date
)
SELECT c.state, c.date, c.cumulative, h.half_date,
       CAST(date_diff('day', h.half_date, c.date) AS INTEGER) AS doubling_days
FROM c LEFT JOIN h ON c.state = h.state AND c.date = h.date
