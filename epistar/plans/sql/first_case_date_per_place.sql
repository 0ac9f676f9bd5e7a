-- First confirmed case and first death per place.
WITH v AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS date)
  FROM caso
), f AS (
  SELECT state, city_ibge_code,
         min(date) FILTER (WHERE confirmed > 0) AS first_case_date,
         min(date) FILTER (WHERE deaths > 0) AS first_death_date
  FROM v WHERE date IS NOT NULL GROUP BY ALL
)
SELECT state, city_ibge_code, first_case_date, first_death_date,
       CAST(date_diff('day', first_case_date, first_death_date) AS INTEGER) AS days_to_first_death
FROM f WHERE first_case_date IS NOT NULL
