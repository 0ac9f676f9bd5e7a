-- New cases and deaths per state and month with state subtotals and a grand total.
SELECT CAST(grouping(state) + grouping(month) AS INTEGER) AS level, state, month,
       CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
FROM (SELECT state, strftime(date, '%Y-%m') AS month, new_confirmed, new_deaths
      FROM caso_full WHERE place_type = 'city')
GROUP BY ROLLUP (state, month)
