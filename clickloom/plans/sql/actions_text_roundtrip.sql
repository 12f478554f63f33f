-- Rows whose text fields hold no '_' or line break, with NULL ids as -1 and NULL keywords as 'null'.
SELECT action_date, coalesce(user_id, -1) AS user_id, session_id, coalesce(page_id, -1) AS page_id, action_time,
       coalesce(search_keyword, 'null') AS search_keyword, coalesce(click_category_id, -1) AS click_category_id,
       coalesce(click_product_id, -1) AS click_product_id, order_category_ids, order_product_ids, pay_category_ids,
       pay_product_ids, coalesce(city_id, -1) AS city_id
FROM user_actions
WHERE NOT regexp_matches(concat_ws('|', action_date, session_id, action_time, coalesce(search_keyword, ''),
                                   order_category_ids, order_product_ids, pay_category_ids, pay_product_ids),
                         '[_\r\n]')
