-- Bulletins with a readable date per normalised state and month.
WITH b AS (
  SELECT CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(t AS DATE) END AS date,
         upper(regexp_replace(col2, '^\s+|\s+$', '', 'g')) AS state, col3 AS url
  FROM (SELECT regexp_replace(col0, '^\s+|\s+$', '', 'g') AS t, col2, col3 FROM boletim WHERE col0 <> 'date')
)
SELECT state, strftime(date, '%Y-%m') AS month, count(*) AS bulletins, count(DISTINCT url) AS distinct_urls
FROM b WHERE date IS NOT NULL GROUP BY state, strftime(date, '%Y-%m')
