-- Registered COVID-19 deaths against case-series deaths per state and month of 2020.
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
), r AS (
  SELECT state, substr(date, 1, 7) AS month, CAST(coalesce(sum(deaths_covid19), 0) AS BIGINT) AS registry_deaths
  FROM l GROUP BY state, substr(date, 1, 7)
), c AS (
  SELECT state, strftime(date, '%Y-%m') AS month, CAST(sum(new_deaths) AS BIGINT) AS case_deaths
  FROM caso_full WHERE place_type = 'city' AND year(date) = 2020 GROUP BY state, strftime(date, '%Y-%m')
), j AS (
  SELECT coalesce(r.state, c.state) AS state, coalesce(r.month, c.month) AS month,
         coalesce(registry_deaths, 0) AS registry_deaths, coalesce(case_deaths, 0) AS case_deaths
  FROM r FULL JOIN c ON r.state = c.state AND r.month = c.month
)
SELECT state, month, registry_deaths, case_deaths, registry_deaths - case_deaths AS difference,
       CASE WHEN case_deaths > 0 THEN CAST(registry_deaths AS DOUBLE) / case_deaths END AS ratio
FROM j
