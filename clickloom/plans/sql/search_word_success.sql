-- Searches and successful searches per word: a click follows before the session's next search.
WITH timed AS (
    SELECT row_number() OVER () AS id, session_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t,
           search_keyword, click_category_id
    FROM user_actions
    WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), searches AS (
    SELECT * FROM timed WHERE t IS NOT NULL AND search_keyword IS NOT NULL AND search_keyword <> 'null'
), clicks AS (
    SELECT DISTINCT session_id, t FROM timed WHERE t IS NOT NULL AND click_category_id <> -1
), judged AS (
    SELECT s.id, s.search_keyword,
           (SELECT min(c.t) FROM clicks c WHERE c.session_id = s.session_id AND c.t >= s.t) AS next_click,
           (SELECT min(n.t) FROM searches n WHERE n.session_id = s.session_id AND n.t > s.t) AS next_search
    FROM searches s
), words AS (
    SELECT DISTINCT id, unnest(string_split(lower(search_keyword), ' ')) AS word,
           next_click IS NOT NULL AND (next_search IS NULL OR next_click < next_search) AS success
    FROM judged
)
SELECT word, count(*) AS searches, count(*) FILTER (success) AS successes, successes / searches AS success_rate
FROM words WHERE word <> '' GROUP BY word
