-- Bulletin publication regularity per normalised state.
WITH b AS (
  SELECT DISTINCT upper(regexp_replace(col2, '^\s+|\s+$', '', 'g')) AS state,
         CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(t AS DATE) END AS date
  FROM (SELECT regexp_replace(col0, '^\s+|\s+$', '', 'g') AS t, col2 FROM boletim WHERE col0 <> 'date')
), g AS (
  SELECT state, date, date_diff('day', lag(date) OVER (PARTITION BY state ORDER BY date), date) - 1 AS gap
  FROM b WHERE date IS NOT NULL
)
SELECT state, min(date) AS first_date, max(date) AS last_date, count(*) AS days_with_bulletin,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY state
