-- Correlation of daily cases with deaths k days later, k = 0..28, per state.
WITH d AS (
  SELECT state, date, sum(new_confirmed) AS c, sum(new_deaths) AS m
  FROM caso_full WHERE place_type = 'city' GROUP BY state, date
), sp AS (
  SELECT state, min(date) AS lo, max(date) AS hi FROM d GROUP BY state
), cal AS (
  SELECT state, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM sp
), s AS (
  SELECT cal.state, cal.date, CAST(coalesce(d.c, 0) AS BIGINT) AS c, CAST(coalesce(d.m, 0) AS BIGINT) AS m
  FROM cal LEFT JOIN d ON cal.state = d.state AND cal.date = d.date
), lags AS (
  SELECT CAST(unnest(range(0, 29)) AS INTEGER) AS lag
), p AS (
  SELECT a.state, l.lag, a.c, b.m
  FROM s a CROSS JOIN lags l JOIN s b ON b.state = a.state AND b.date = a.date + l.lag
), st AS (
  SELECT state, lag, count(*) AS pairs, corr(c, m) AS r, min(c) = max(c) AS fc, min(m) = max(m) AS fm
  FROM p GROUP BY state, lag
), sc AS (
  SELECT sp.state, l.lag, coalesce(st.pairs, 0) AS pairs,
         CASE WHEN st.pairs >= 2 AND NOT st.fc AND NOT st.fm THEN st.r END AS correlation
  FROM sp CROSS JOIN lags l LEFT JOIN st ON st.state = sp.state AND st.lag = l.lag
)
SELECT state, lag, pairs, correlation,
       (row_number() OVER (PARTITION BY state ORDER BY correlation DESC NULLS LAST, lag) = 1
        AND correlation IS NOT NULL) AS best
FROM sc
