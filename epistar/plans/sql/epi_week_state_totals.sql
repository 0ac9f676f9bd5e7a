-- New cases and deaths per state and epidemiological week.
SELECT state, epidemiological_week, CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths, count(DISTINCT date) AS days
FROM caso_full WHERE place_type = 'city' GROUP BY state, epidemiological_week
