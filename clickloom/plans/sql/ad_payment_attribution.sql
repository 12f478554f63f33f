-- Clicks per ad, and payments credited to the user's latest click at or before them.
WITH clicks AS (
    SELECT msg_offset, f[1]::BIGINT AS ms, f[4]::BIGINT AS user_id, f[5]::BIGINT AS ad_id
    FROM (SELECT DISTINCT msg_offset, string_split(value, ' ') AS f FROM ad_click_messages)
    WHERE len(f) = 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
      AND regexp_full_match(f[5], '[+-]?[0-9]+')
), latest AS (
    SELECT user_id, ms, arg_max(ad_id, msg_offset) AS ad_id FROM clicks GROUP BY user_id, ms
), paid AS (
    SELECT user_id, epoch_ms(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS ms
    FROM user_actions
    WHERE pay_category_ids <> 'null'
      AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), credited AS (
    SELECT c.ad_id, count(*) AS payments
    FROM (SELECT * FROM paid WHERE ms IS NOT NULL) p
    ASOF LEFT JOIN latest c ON p.user_id = c.user_id AND p.ms >= c.ms
    GROUP BY c.ad_id
)
SELECT a.ad_id, a.clicks, coalesce(c.payments, 0) AS payments
FROM (SELECT ad_id, count(*) AS clicks FROM clicks GROUP BY ad_id) a LEFT JOIN credited c ON a.ad_id = c.ad_id
UNION ALL
SELECT NULL, 0, payments FROM credited WHERE ad_id IS NULL
