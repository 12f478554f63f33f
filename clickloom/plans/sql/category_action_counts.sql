-- Clicks, order entries and pay entries per category, each kind counted independently.
WITH e AS (
  SELECT click_category_id AS category_id, 'click' AS kind FROM user_actions
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  UNION ALL
  SELECT TRY_CAST(trim(x) AS BIGINT), 'order' FROM user_actions, unnest(string_split(order_category_ids, ',')) AS t(x)
  WHERE order_category_ids <> 'null' AND regexp_full_match(trim(x), '-?[0-9]+')
  UNION ALL
  SELECT TRY_CAST(trim(x) AS BIGINT), 'pay' FROM user_actions, unnest(string_split(pay_category_ids, ',')) AS t(x)
  WHERE pay_category_ids <> 'null' AND regexp_full_match(trim(x), '-?[0-9]+')
)
SELECT category_id,
       count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count,
       count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM e WHERE category_id IS NOT NULL GROUP BY category_id
