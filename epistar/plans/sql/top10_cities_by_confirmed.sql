-- Ten places with most cumulative confirmed cases per state.
SELECT state, rank, city_ibge_code, city, confirmed, confirmed_per_100k FROM (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY last_available_confirmed DESC, city_ibge_code) AS INTEGER) AS rank,
         city_ibge_code, city, last_available_confirmed AS confirmed,
         last_available_confirmed_per_100k_inhabitants AS confirmed_per_100k
  FROM caso_full WHERE place_type = 'city' AND is_last AND city_ibge_code IS NOT NULL
) WHERE rank <= 10
