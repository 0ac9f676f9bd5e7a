-- Registry deaths of a bulletin's state as known at the end of the bulletin's date.
WITH b AS (
  SELECT DISTINCT CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(t AS DATE) END AS date,
         upper(regexp_replace(col2, '^\s+|\s+$', '', 'g')) AS state, col3 AS url
  FROM (SELECT regexp_replace(col0, '^\s+|\s+$', '', 'g') AS t, col2, col3 FROM boletim WHERE col0 <> 'date')
), r AS (
  SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, date AS death_date, extracted_at,
         max(deaths_total_2020) AS deaths, max(deaths_covid19) AS covid19_deaths
  FROM obito_cartorio GROUP BY ALL
), days AS (SELECT DISTINCT state, date FROM b WHERE date IS NOT NULL
), known AS (
  SELECT d.state, d.date, r.death_date, r.extracted_at, r.deaths, r.covid19_deaths
  FROM days d JOIN r ON r.state = d.state AND r.extracted_at < d.date + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY d.state, d.date, r.death_date ORDER BY r.extracted_at DESC) = 1
), totals AS (
  SELECT state, date, count(*) AS days, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(covid19_deaths) AS BIGINT) AS covid19_deaths,
         max(extracted_at) AS last_extracted_at
  FROM known GROUP BY ALL
)
SELECT b.date, b.state, b.url, coalesce(t.days, 0) AS days, t.deaths, t.covid19_deaths, t.last_extracted_at
FROM b LEFT JOIN totals t ON t.state = b.state AND t.date = b.date WHERE b.date IS NOT NULL
