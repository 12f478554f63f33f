-- Per 60-second arrival window ending at every multiple of 10 s, clicks per 10-second event-time bucket.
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
  SELECT (epoch_us(published_at) // 10000000) * 10000000 + k * 10000000 AS e,
         (event_ms // 10000) * 10000000 AS b
  FROM v, range(1, 7) AS t(k)
)
SELECT make_timestamp(e) AS window_end, make_timestamp(b) AS bucket_start, strftime(make_timestamp(b), '%M:%S') AS xtime,
       count(*) AS clicks
FROM w GROUP BY e, b
