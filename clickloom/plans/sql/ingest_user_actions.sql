-- Typed rows of the action log: valid times only, -1 ids and 'null' keywords as NULL, id lists as arrays.
WITH a AS (
  SELECT *,
         CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_ts
  FROM user_actions
)
SELECT TRY_CAST(action_date AS DATE) AS action_date, nullif(user_id, -1) AS user_id, session_id,
       nullif(page_id, -1) AS page_id, action_ts, nullif(search_keyword, 'null') AS search_keyword,
       nullif(click_category_id, -1) AS click_category_id, nullif(click_product_id, -1) AS click_product_id,
       CASE WHEN order_category_ids IS NULL OR order_category_ids = 'null' THEN NULL ELSE list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: TRY_CAST(x AS BIGINT)) END AS order_category_ids,
       CASE WHEN order_product_ids IS NULL OR order_product_ids = 'null' THEN NULL ELSE list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: TRY_CAST(x AS BIGINT)) END AS order_product_ids,
       CASE WHEN pay_category_ids IS NULL OR pay_category_ids = 'null' THEN NULL ELSE list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: TRY_CAST(x AS BIGINT)) END AS pay_category_ids,
       CASE WHEN pay_product_ids IS NULL OR pay_product_ids = 'null' THEN NULL ELSE list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: TRY_CAST(x AS BIGINT)) END AS pay_product_ids,
       nullif(city_id, -1) AS city_id
FROM a
WHERE action_ts IS NOT NULL
  AND NOT (coalesce(CASE WHEN order_category_ids IS NULL OR order_category_ids = 'null' THEN false ELSE list_bool_or(list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) END, false)
       OR coalesce(CASE WHEN order_product_ids IS NULL OR order_product_ids = 'null' THEN false ELSE list_bool_or(list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) END, false)
       OR coalesce(CASE WHEN pay_category_ids IS NULL OR pay_category_ids = 'null' THEN false ELSE list_bool_or(list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) END, false)
       OR coalesce(CASE WHEN pay_product_ids IS NULL OR pay_product_ids = 'null' THEN false ELSE list_bool_or(list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x)), lambda x: x <> ''), lambda x: NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) END, false))
