-- Latest registry deaths per state, month, cause and year, in long form.
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT date, state, epidemiological_week_2019, epidemiological_week_2020, deaths_indeterminate_2019,
           deaths_respiratory_failure_2019, deaths_others_2019, deaths_pneumonia_2019, deaths_septicemia_2019,
           deaths_sars_2019, deaths_covid19, deaths_total_2019, deaths_indeterminate_2020,
           deaths_respiratory_failure_2020, deaths_others_2020, deaths_pneumonia_2020, deaths_septicemia_2020,
           deaths_sars_2020, deaths_total_2020, extracted_at,
           row_number() OVER (PARTITION BY date, state ORDER BY extracted_at DESC, deaths_total_2020 DESC, epidemiological_week_2019 DESC NULLS LAST, epidemiological_week_2020 DESC NULLS LAST, deaths_indeterminate_2019 DESC NULLS LAST, deaths_respiratory_failure_2019 DESC NULLS LAST, deaths_others_2019 DESC NULLS LAST, deaths_pneumonia_2019 DESC NULLS LAST, deaths_septicemia_2019 DESC NULLS LAST, deaths_sars_2019 DESC NULLS LAST, deaths_covid19 DESC NULLS LAST, deaths_total_2019 DESC NULLS LAST, deaths_indeterminate_2020 DESC NULLS LAST, deaths_respiratory_failure_2020 DESC NULLS LAST, deaths_others_2020 DESC NULLS LAST, deaths_pneumonia_2020 DESC NULLS LAST, deaths_septicemia_2020 DESC NULLS LAST, deaths_sars_2020 DESC NULLS LAST) AS rn
    FROM obito_cartorio)
  WHERE rn = 1
), u AS (
  SELECT state, substr(date, 1, 7) AS month, 'indeterminate' AS cause, 2019 AS year, deaths_indeterminate_2019 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'respiratory_failure' AS cause, 2019 AS year, deaths_respiratory_failure_2019 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'others' AS cause, 2019 AS year, deaths_others_2019 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'pneumonia' AS cause, 2019 AS year, deaths_pneumonia_2019 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'septicemia' AS cause, 2019 AS year, deaths_septicemia_2019 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'sars' AS cause, 2019 AS year, deaths_sars_2019 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'total' AS cause, 2019 AS year, deaths_total_2019 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'indeterminate' AS cause, 2020 AS year, deaths_indeterminate_2020 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'respiratory_failure' AS cause, 2020 AS year, deaths_respiratory_failure_2020 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'others' AS cause, 2020 AS year, deaths_others_2020 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'pneumonia' AS cause, 2020 AS year, deaths_pneumonia_2020 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'septicemia' AS cause, 2020 AS year, deaths_septicemia_2020 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'sars' AS cause, 2020 AS year, deaths_sars_2020 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'total' AS cause, 2020 AS year, deaths_total_2020 AS v FROM l UNION ALL
  SELECT state, substr(date, 1, 7) AS month, 'covid19' AS cause, 2020 AS year, deaths_covid19 AS v FROM l
)
SELECT state, month, cause, CAST(year AS INTEGER) AS year, CAST(sum(v) AS BIGINT) AS deaths
FROM u GROUP BY state, month, cause, year
