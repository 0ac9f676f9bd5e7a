-- Gap-free daily series per place: calendar per place, as-of join to the latest report.
WITH v AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS date)
  FROM caso
), lastday AS (
  SELECT max(date) AS m FROM v
), r AS (
  SELECT state, coalesce(city_ibge_code, -1) AS k, city_ibge_code, date, max(confirmed) AS c, max(deaths) AS d
  FROM v WHERE date IS NOT NULL AND confirmed IS NOT NULL GROUP BY ALL
), f AS (
  SELECT state, k, city_ibge_code, min(date) AS first_date FROM r GROUP BY ALL
), cal AS (
  SELECT state, k, city_ibge_code, first_date,
         CAST(unnest(generate_series(first_date, (SELECT m FROM lastday), INTERVAL 1 DAY)) AS DATE) AS day
  FROM f
), j AS (
  SELECT cal.state, cal.city_ibge_code, cal.day, cal.first_date, r.date AS lad, r.c, r.d
  FROM cal ASOF LEFT JOIN r ON cal.state = r.state AND cal.k = r.k AND r.date <= cal.day
)
SELECT state, city_ibge_code, day AS date, lad AS last_available_date,
       c AS last_available_confirmed, d AS last_available_deaths, lad <> day AS is_repeated,
       CAST(date_diff('day', first_date, day) + 1 AS INTEGER) AS order_for_place,
       CASE WHEN day = first_date THEN c ELSE c - lag(c) OVER w END AS new_confirmed,
       CASE WHEN day = first_date THEN d ELSE d - lag(d) OVER w END AS new_deaths
FROM j WINDOW w AS (PARTITION BY state, city_ibge_code ORDER BY day)
