-- One row per session: owner, first and last parsed time, action counts and distinct pages.
SELECT session_id, min(user_id) AS user_id,
       min(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END) AS first_ts,
       max(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END) AS last_ts,
       count(*) AS actions,
       count(*) FILTER (WHERE click_category_id IS NOT NULL AND click_category_id <> -1) AS clicks,
       count(*) FILTER (WHERE order_category_ids IS NOT NULL AND order_category_ids <> 'null') AS orders,
       count(*) FILTER (WHERE pay_category_ids IS NOT NULL AND pay_category_ids <> 'null') AS pays,
       count(DISTINCT page_id) AS pages
FROM user_actions GROUP BY session_id
