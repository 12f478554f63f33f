-- Final counters: per user, counts added batch by batch (3 s of publish time) until the batch where some
-- counter reaches 30; in that batch a count of 30 or more is not added.
WITH p AS (SELECT msg_offset, published_at, string_split(value, ' ') AS f FROM ad_click_messages),
v AS (
  SELECT DISTINCT msg_offset, published_at, TRY_CAST(f[1] AS BIGINT) AS event_ms, f[2] AS area, f[3] AS city,
         TRY_CAST(f[4] AS BIGINT) AS user_id, TRY_CAST(f[5] AS BIGINT) AS ad_id
  FROM p
  WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
),
per AS (
  SELECT strftime(make_timestamp(event_ms * 1000), '%Y-%m-%d') AS dt, user_id, ad_id,
         epoch_us(published_at) // 3000000 AS slot, count(*) AS c
  FROM v GROUP BY 1, 2, 3, 4
), run AS (
  SELECT *, sum(c) OVER (PARTITION BY dt, user_id, ad_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM per
), ban AS (
  SELECT user_id, min(slot) AS ban_slot FROM run WHERE total >= 30 GROUP BY user_id
)
SELECT r.dt, r.user_id, r.ad_id, CAST(sum(r.c) AS BIGINT) AS click_count
FROM run r LEFT JOIN ban b USING (user_id)
WHERE b.ban_slot IS NULL OR r.slot < b.ban_slot OR (r.slot = b.ban_slot AND r.c < 30)
GROUP BY 1, 2, 3
