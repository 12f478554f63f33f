-- Valid clicks per ad in 9-second publish-time windows starting every 3 seconds.
WITH p AS (SELECT msg_offset, published_at, string_split(value, ' ') AS f FROM ad_click_messages),
v AS (
  SELECT DISTINCT msg_offset, published_at, TRY_CAST(f[1] AS BIGINT) AS event_ms, f[2] AS area, f[3] AS city,
         TRY_CAST(f[4] AS BIGINT) AS user_id, TRY_CAST(f[5] AS BIGINT) AS ad_id
  FROM p
  WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
),
w AS (
  SELECT (epoch_us(published_at) // 3000000) * 3000000 - k * 3000000 AS s, ad_id
  FROM v, range(0, 3) AS t(k)
)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 9000000) AS window_end, ad_id, count(*) AS clicks
FROM w GROUP BY s, ad_id
