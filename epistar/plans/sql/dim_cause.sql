-- Cause dimension: distinct 2019 cause counts with the COVID-19 count as name and key.
SELECT deaths_indeterminate_2019, deaths_respiratory_failure_2019, deaths_others_2019,
       deaths_pneumonia_2019, deaths_septicemia_2019, deaths_sars_2019,
       deaths_covid19 AS cause_name, deaths_covid19 AS cause_key
FROM (SELECT DISTINCT deaths_indeterminate_2019, deaths_respiratory_failure_2019, deaths_others_2019,
             deaths_pneumonia_2019, deaths_septicemia_2019, deaths_sars_2019, deaths_covid19
      FROM obito_cartorio)
