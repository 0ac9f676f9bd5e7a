-- New and cumulative counts per state and day over city rows.
SELECT state, date, CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CAST(sum(last_available_confirmed) AS BIGINT) AS confirmed, CAST(sum(last_available_deaths) AS BIGINT) AS deaths,
       count(*) AS places, count(*) FILTER (WHERE is_repeated) AS stale_places
FROM caso_full WHERE place_type = 'city' GROUP BY state, date
