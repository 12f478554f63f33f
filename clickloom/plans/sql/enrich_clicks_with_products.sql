-- Every click row with its product name and channel.
SELECT a.session_id, a.action_time, a.click_category_id, a.click_product_id, p.product_name, p.extend_info
FROM user_actions a LEFT JOIN products p ON a.click_product_id = p.product_id
WHERE a.click_product_id IS NOT NULL AND a.click_product_id <> -1
