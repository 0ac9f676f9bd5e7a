-- Confirmed totals per state and day, one column per place type.
WITH v AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS date)
  FROM caso
)
SELECT date, state,
       CAST(sum(confirmed) FILTER (WHERE place_type = 'city') AS BIGINT) AS city_confirmed,
       CAST(sum(confirmed) FILTER (WHERE place_type = 'state') AS BIGINT) AS state_confirmed
FROM v WHERE date IS NOT NULL GROUP BY date, state
