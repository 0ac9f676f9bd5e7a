-- Location dimension: distinct places with the place code as key.
SELECT DISTINCT state, city, city_ibge_code AS location_key, place_type FROM caso
