-- Loaded rows per table: rows without a tab or line break in any text field.
SELECT 'user_visit_action' AS table_name, count(*) AS row_count FROM user_actions
WHERE NOT regexp_matches(concat_ws('|', action_date, session_id, action_time, coalesce(search_keyword, ''),
      order_category_ids, order_product_ids, pay_category_ids, pay_product_ids), '[\t\r\n]')
UNION ALL
SELECT 'product_info', count(*) FROM products
WHERE NOT regexp_matches(concat_ws('|', coalesce(product_name, ''), coalesce(extend_info, '')), '[\t\r\n]')
UNION ALL
SELECT 'city_info', count(*) FROM cities
WHERE NOT regexp_matches(concat_ws('|', coalesce(city_name, ''), coalesce(area, '')), '[\t\r\n]')
