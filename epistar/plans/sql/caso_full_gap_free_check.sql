-- Holes in each place's daily series between two rows.
WITH d AS (
  SELECT DISTINCT state, city_ibge_code, date FROM caso_full
), l AS (
  SELECT *, lag(date) OVER (PARTITION BY state, city_ibge_code ORDER BY date) AS prev FROM d
)
SELECT state, city_ibge_code, prev + 1 AS gap_start, date - 1 AS gap_end,
       CAST(date_diff('day', prev, date) - 1 AS BIGINT) AS missing_days
FROM l WHERE date_diff('day', prev, date) > 1
