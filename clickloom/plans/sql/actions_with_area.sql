-- Every action with its city name and area, 'unknown' for NULL, 0 or unlisted cities.
SELECT a.session_id, a.action_time, a.city_id,
       coalesce(c.city_name, 'unknown') AS city_name, coalesce(c.area, 'unknown') AS area
FROM user_actions a LEFT JOIN cities c ON a.city_id = c.city_id
