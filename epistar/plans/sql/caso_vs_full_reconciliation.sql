-- Latest report per place against its last day in the daily series.
WITH v AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS date)
  FROM caso
), p AS (
  SELECT state, city_ibge_code, date, max(confirmed) AS c FROM v WHERE date IS NOT NULL GROUP BY ALL
), r AS (
  SELECT state, city_ibge_code, date AS report_date, c AS report_confirmed
  FROM (SELECT *, row_number() OVER (PARTITION BY state, city_ibge_code ORDER BY date DESC) AS rn FROM p)
  WHERE rn = 1
), s AS (
  SELECT state, city_ibge_code, date AS series_date, last_available_confirmed AS series_confirmed
  FROM (SELECT *, row_number() OVER (PARTITION BY state, city_ibge_code
                                     ORDER BY date DESC, last_available_confirmed DESC) AS rn FROM caso_full)
  WHERE rn = 1
)
SELECT coalesce(r.state, s.state) AS state, coalesce(r.city_ibge_code, s.city_ibge_code) AS city_ibge_code,
       report_date, report_confirmed, series_date, series_confirmed,
       coalesce(report_confirmed = series_confirmed, false) AS matches
FROM r FULL JOIN s ON r.state = s.state AND r.city_ibge_code IS NOT DISTINCT FROM s.city_ibge_code
