-- Place codes with more than one location-dimension row, and their spellings.
SELECT location_key, count(*) AS variants, list_sort(list_distinct(list(city))) AS cities
FROM (SELECT DISTINCT state, city, city_ibge_code AS location_key, place_type FROM caso)
WHERE location_key IS NOT NULL
GROUP BY location_key HAVING count(*) > 1
