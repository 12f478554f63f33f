-- The five products most often paid for in one basket with each product.
WITH entries AS (
  SELECT row_number() OVER () AS basket, pay_product_ids AS l FROM user_actions
  WHERE pay_product_ids IS NOT NULL AND pay_product_ids <> 'null'
), items AS (
  SELECT DISTINCT basket, TRY_CAST(trim(x) AS BIGINT) AS id
  FROM (SELECT basket, unnest(string_split(l, ',')) AS x FROM entries)
  WHERE regexp_full_match(trim(x), '-?[0-9]+') AND TRY_CAST(trim(x) AS BIGINT) IS NOT NULL
), pairs AS (
  SELECT a.id AS product_id, b.id AS companion_id, count(*) AS baskets
  FROM items a JOIN items b ON a.basket = b.basket AND a.id <> b.id GROUP BY ALL
)
SELECT product_id, companion_id, baskets,
       row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, companion_id) AS rank
FROM pairs QUALIFY rank <= 5
