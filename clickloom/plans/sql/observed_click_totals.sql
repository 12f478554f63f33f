-- Input rows, distinct offsets, and distinct offsets with a valid or malformed message.
WITH p AS (SELECT msg_offset, published_at, string_split(value, ' ') AS f FROM ad_click_messages),
v AS (
  SELECT DISTINCT msg_offset, published_at, TRY_CAST(f[1] AS BIGINT) AS event_ms, f[2] AS area, f[3] AS city,
         TRY_CAST(f[4] AS BIGINT) AS user_id, TRY_CAST(f[5] AS BIGINT) AS ad_id
  FROM p
  WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
)
SELECT (SELECT count(*) FROM ad_click_messages) AS rows_read,
       (SELECT count(DISTINCT msg_offset) FROM ad_click_messages) AS distinct_offsets,
       (SELECT count(*) FROM v) AS valid_messages,
       (SELECT count(DISTINCT msg_offset) FROM ad_click_messages) - (SELECT count(*) FROM v) AS malformed_messages
