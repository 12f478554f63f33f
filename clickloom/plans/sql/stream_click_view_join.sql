-- Pairs of a valid click and a log message of the same user in the same 5-second event-time window.
WITH p AS (SELECT msg_offset, published_at, string_split(value, ' ') AS f FROM ad_click_messages),
v AS (
  SELECT DISTINCT msg_offset, published_at, TRY_CAST(f[1] AS BIGINT) AS event_ms, f[2] AS area, f[3] AS city,
         TRY_CAST(f[4] AS BIGINT) AS user_id, TRY_CAST(f[5] AS BIGINT) AS ad_id
  FROM p
  WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
),
lg AS (
  SELECT DISTINCT msg_offset, value FROM page_log_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.reqtime') IN ('BIGINT', 'UBIGINT')
    AND json_type(value, '$.uid') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.uid'), '-?[0-9]+')
), l AS (
  SELECT msg_offset AS log_offset, TRY_CAST(json_extract_string(value, '$.uid') AS BIGINT) AS user_id,
         (CAST(json_extract(value, '$.reqtime') AS BIGINT) // 5000) * 5000 AS w
  FROM lg
)
SELECT make_timestamp(l.w * 1000) AS window_start, v.user_id, v.ad_id, v.msg_offset AS click_offset, l.log_offset
FROM v JOIN l ON v.user_id = l.user_id AND (v.event_ms // 5000) * 5000 = l.w
