-- Deaths per state and month of death as known at the end of every later month.
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(extracted_at)), date_trunc('month', max(extracted_at)),
                                INTERVAL 1 MONTH)) AS m
  FROM obito_cartorio
), known AS (
  SELECT o.state, o.date, m, max(struct_pack(e := extracted_at, d := deaths_total_2020)).d AS d
  FROM obito_cartorio o JOIN months ON o.extracted_at < m + INTERVAL 1 MONTH
  GROUP BY ALL
), t AS (
  SELECT state, substr(date, 1, 7) AS death_month, strftime(m, '%Y-%m') AS known_month,
         count(*) AS days, CAST(sum(d) AS BIGINT) AS deaths
  FROM known GROUP BY ALL
)
SELECT *, deaths / nullif(last_value(deaths) OVER (PARTITION BY state, death_month ORDER BY known_month
       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS completeness
FROM t
