-- Tokens of each search keyword (Java split semantics); keywords without tokens give no row.
WITH s AS (
  SELECT session_id, action_time, search_keyword,
         CASE WHEN search_keyword = '' THEN [''] WHEN rtrim(search_keyword, ' ') = '' THEN []
              ELSE string_split(rtrim(search_keyword, ' '), ' ') END AS toks
  FROM user_actions WHERE search_keyword IS NOT NULL AND search_keyword <> 'null'
)
SELECT session_id, action_time, search_keyword, CAST(i AS INTEGER) AS pos, toks[i] AS token,
       CAST(length(toks[i]) AS INTEGER) AS token_length
FROM s, range(1, len(toks) + 1) AS t(i)
