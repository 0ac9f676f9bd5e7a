-- Death-fact date keys without a date-dimension row.
WITH dd AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(col0, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(col0, '^\s+|\s+$', '', 'g') AS DATE) END AS d FROM boletim WHERE col0 <> 'date'
  UNION
  SELECT CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END FROM caso
)
SELECT date AS date_key, count(*) AS fact_rows FROM obito_cartorio
WHERE CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END IS NULL OR CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END NOT IN (SELECT d FROM dd WHERE d IS NOT NULL)
GROUP BY date
