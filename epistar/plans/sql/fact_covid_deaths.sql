-- Death facts: registry rows as they are, keyed by date text and state.
SELECT date AS date_key, state AS location_key, deaths_covid19 AS covid19_deaths,
       deaths_total_2019, deaths_total_2020
FROM obito_cartorio
