-- 'Name: ' followed by the user name, or 'Name: null'.
SELECT user_id, 'Name: ' || coalesce(username, 'null') AS greeting FROM site_users
