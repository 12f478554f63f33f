-- Top 10 categories: a row counts for its first action (click, else order list, else pay list).
WITH k AS (
  SELECT click_category_id AS cc, order_category_ids AS o, pay_category_ids AS p,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
              WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay' END AS kind
  FROM user_actions
), e AS (
  SELECT cc AS category_id, kind FROM k WHERE kind = 'click'
  UNION ALL
  SELECT TRY_CAST(trim(x) AS BIGINT), kind FROM k, unnest(string_split(o, ',')) AS t(x)
  WHERE kind = 'order' AND regexp_full_match(trim(x), '-?[0-9]+')
  UNION ALL
  SELECT TRY_CAST(trim(x) AS BIGINT), kind FROM k, unnest(string_split(p, ',')) AS t(x)
  WHERE kind = 'pay' AND regexp_full_match(trim(x), '-?[0-9]+')
), c AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM e WHERE category_id IS NOT NULL GROUP BY category_id
)
SELECT category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
FROM c ORDER BY rank LIMIT 10
