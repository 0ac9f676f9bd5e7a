-- Series rows whose new_confirmed differs from the change against the previous day.
WITH e AS (
  SELECT a.state, a.city_ibge_code, a.date, a.new_confirmed,
         CASE WHEN b.date IS NULL THEN a.last_available_confirmed
              ELSE a.last_available_confirmed - b.last_available_confirmed END AS expected
  FROM caso_full a LEFT JOIN caso_full b
    ON a.state = b.state AND a.city_ibge_code IS NOT DISTINCT FROM b.city_ibge_code AND b.date = a.date - 1
)
SELECT state, city_ibge_code, date, new_confirmed, expected, new_confirmed - expected AS difference
FROM e WHERE new_confirmed <> expected
