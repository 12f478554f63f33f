-- The profiles, unchanged.
SELECT user_id, username, age FROM site_users
