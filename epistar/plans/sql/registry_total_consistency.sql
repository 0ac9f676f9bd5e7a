-- Registry rows whose totals differ from the sum of their cause columns.
WITH s AS (
  SELECT date, state, extracted_at, deaths_total_2019,
         CASE WHEN coalesce(deaths_indeterminate_2019, deaths_respiratory_failure_2019, deaths_others_2019,
                            deaths_pneumonia_2019, deaths_septicemia_2019, deaths_sars_2019) IS NOT NULL
              THEN coalesce(deaths_indeterminate_2019, 0) + coalesce(deaths_respiratory_failure_2019, 0)
                   + coalesce(deaths_others_2019, 0) + coalesce(deaths_pneumonia_2019, 0)
                   + coalesce(deaths_septicemia_2019, 0) + coalesce(deaths_sars_2019, 0) END AS sum_2019,
         deaths_total_2020,
         CASE WHEN coalesce(deaths_indeterminate_2020, deaths_respiratory_failure_2020, deaths_others_2020,
                            deaths_pneumonia_2020, deaths_septicemia_2020, deaths_sars_2020, deaths_covid19) IS NOT NULL
              THEN coalesce(deaths_indeterminate_2020, 0) + coalesce(deaths_respiratory_failure_2020, 0)
                   + coalesce(deaths_others_2020, 0) + coalesce(deaths_pneumonia_2020, 0)
                   + coalesce(deaths_septicemia_2020, 0) + coalesce(deaths_sars_2020, 0)
                   + coalesce(deaths_covid19, 0) END AS sum_2020
  FROM obito_cartorio
)
SELECT * FROM s
WHERE deaths_total_2019 IS DISTINCT FROM sum_2019 OR deaths_total_2020 IS DISTINCT FROM sum_2020
