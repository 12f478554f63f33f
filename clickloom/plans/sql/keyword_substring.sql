-- Code points [0, 5) of each keyword, clamped; rows whose keyword is the text 'null' are left out.
SELECT session_id, action_time, search_keyword, substr(search_keyword, 1, 5) AS keyword_part
FROM user_actions WHERE search_keyword IS NULL OR search_keyword <> 'null'
