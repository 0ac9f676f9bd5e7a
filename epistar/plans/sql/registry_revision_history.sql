-- Extractions per registry cell and growth of the 2020 total between first and last.
WITH g AS (
  SELECT date, state, count(DISTINCT extracted_at) AS extractions, count(*) AS rows,
         min(extracted_at) AS fe, max(extracted_at) AS le
  FROM obito_cartorio GROUP BY date, state
), f AS (
  SELECT date, state, extracted_at, max(deaths_total_2020) AS t FROM obito_cartorio GROUP BY date, state, extracted_at
)
SELECT g.date, g.state, extractions, rows, fe AS first_extracted, le AS last_extracted,
       f1.t AS first_total, f2.t AS last_total, f2.t - f1.t AS growth,
       CAST(date_diff('day',
            CASE WHEN regexp_matches(regexp_replace(g.date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN TRY_CAST(regexp_replace(g.date, '^\s+|\s+$', '', 'g') AS DATE) END,
            CAST(fe AS DATE)) AS INTEGER) AS lag_days
FROM g JOIN f f1 ON f1.date = g.date AND f1.state = g.state AND f1.extracted_at = g.fe
       JOIN f f2 ON f2.date = g.date AND f2.state = g.state AND f2.extracted_at = g.le
