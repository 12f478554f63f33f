-- Ad clicks (valid messages), shop clicks and shop payments of every user with at least one of them.
WITH p AS (SELECT msg_offset, published_at, string_split(value, ' ') AS f FROM ad_click_messages),
v AS (
  SELECT DISTINCT msg_offset, published_at, TRY_CAST(f[1] AS BIGINT) AS event_ms, f[2] AS area, f[3] AS city,
         TRY_CAST(f[4] AS BIGINT) AS user_id, TRY_CAST(f[5] AS BIGINT) AS ad_id
  FROM p
  WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
),
events AS (
  SELECT user_id, 1 AS ad, 0 AS click, 0 AS pay FROM v
  UNION ALL
  SELECT user_id, 0, 1, 0 FROM user_actions WHERE click_category_id <> -1
  UNION ALL
  SELECT user_id, 0, 0, 1 FROM user_actions WHERE pay_category_ids <> 'null'
)
SELECT user_id, CAST(sum(ad) AS BIGINT) AS ad_clicks, CAST(sum(click) AS BIGINT) AS shop_clicks,
       CAST(sum(pay) AS BIGINT) AS payments
FROM events WHERE user_id IS NOT NULL GROUP BY user_id
