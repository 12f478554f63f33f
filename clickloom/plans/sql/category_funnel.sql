-- Per category: sessions with a click on it, and of those the ones with an order or payment of it strictly later.
WITH a AS (
  SELECT session_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts, click_category_id,
         order_category_ids, pay_category_ids
  FROM user_actions
  WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), e AS (
  SELECT session_id, ts, click_category_id AS category_id, 'click' AS kind FROM a
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  UNION ALL
  SELECT session_id, ts, TRY_CAST(trim(x) AS BIGINT), 'order' FROM a, unnest(string_split(order_category_ids, ',')) AS t(x)
  WHERE order_category_ids <> 'null' AND regexp_full_match(trim(x), '-?[0-9]+') AND TRY_CAST(trim(x) AS BIGINT) IS NOT NULL
  UNION ALL
  SELECT session_id, ts, TRY_CAST(trim(x) AS BIGINT), 'pay' FROM a, unnest(string_split(pay_category_ids, ',')) AS t(x)
  WHERE pay_category_ids <> 'null' AND regexp_full_match(trim(x), '-?[0-9]+') AND TRY_CAST(trim(x) AS BIGINT) IS NOT NULL
), s AS (
  SELECT session_id, category_id, min(ts) FILTER (WHERE kind = 'click') AS first_click,
         max(ts) FILTER (WHERE kind = 'order') AS last_order, max(ts) FILTER (WHERE kind = 'pay') AS last_pay
  FROM e GROUP BY 1, 2
), c AS (
  SELECT category_id, count(*) AS clicked_sessions,
         count(*) FILTER (WHERE last_order > first_click) AS ordered_sessions,
         count(*) FILTER (WHERE last_pay > first_click) AS paid_sessions
  FROM s WHERE first_click IS NOT NULL GROUP BY 1
)
SELECT category_id, clicked_sessions, ordered_sessions, paid_sessions,
       CAST(ordered_sessions AS DOUBLE) / clicked_sessions AS order_rate,
       CAST(paid_sessions AS DOUBLE) / clicked_sessions AS pay_rate
FROM c
