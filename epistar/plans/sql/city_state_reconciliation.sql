-- State-level report against the sum of its places' reports per state and day.
WITH v AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS date)
  FROM caso
), pp AS (
  SELECT state, date, place_type, city_ibge_code, max(confirmed) AS confirmed
  FROM v WHERE date IS NOT NULL AND place_type IN ('city', 'state') GROUP BY ALL
), d AS (
  SELECT state, date, bool_or(place_type = 'state') AS has_state,
         max(confirmed) FILTER (WHERE place_type = 'state') AS state_confirmed,
         CAST(sum(confirmed) FILTER (WHERE place_type = 'city') AS BIGINT) AS cities_confirmed,
         count(confirmed) FILTER (WHERE place_type = 'city') AS cities_reporting
  FROM pp GROUP BY ALL
)
SELECT state, date, state_confirmed, cities_confirmed, cities_reporting,
       state_confirmed - cities_confirmed AS difference
FROM d WHERE has_state
