-- The cities, unchanged.
SELECT city_id, city_name, area FROM cities
