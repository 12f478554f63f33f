-- One row per product touched: the clicked product, and every valid ordered or paid entry.
WITH lists AS (
  SELECT session_id, action_time, 'order' AS kind, order_product_ids AS l FROM user_actions
  WHERE order_product_ids IS NOT NULL AND order_product_ids <> 'null'
  UNION ALL
  SELECT session_id, action_time, 'pay', pay_product_ids FROM user_actions
  WHERE pay_product_ids IS NOT NULL AND pay_product_ids <> 'null'
), valid AS (
  SELECT session_id, action_time, kind,
         list_transform(list_filter(list_transform(string_split(l, ','), lambda x: trim(x)),
                                    lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL),
                        lambda x: TRY_CAST(x AS BIGINT)) AS ids
  FROM lists
)
SELECT session_id, action_time, 'click' AS kind, 1 AS pos, click_product_id AS product_id FROM user_actions
WHERE click_product_id IS NOT NULL AND click_product_id <> -1
UNION ALL
SELECT session_id, action_time, kind, CAST(i AS INTEGER) AS pos, ids[i] AS product_id
FROM valid, range(1, len(ids) + 1) AS t(i)
