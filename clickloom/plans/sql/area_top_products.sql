-- Per area, product names with click rank <= 3 (ties share a rank) and the two-city share remark.
WITH c AS (
  SELECT ci.area, p.product_name, ci.city_name
  FROM user_actions a
  JOIN products p ON a.click_product_id = p.product_id
  JOIN cities ci ON a.city_id = ci.city_id
  WHERE a.click_product_id IS NOT NULL AND a.click_product_id <> -1
), pc AS (
  SELECT area, product_name, city_name, count(*) AS clicks FROM c GROUP BY 1, 2, 3
), g AS (
  SELECT area, product_name, sum(clicks) AS total, count(*) AS n_cities FROM pc GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY total DESC) AS INTEGER) AS rnk FROM g
), top2 AS (
  SELECT pc.*, g.total,
         row_number() OVER (PARTITION BY pc.area, pc.product_name ORDER BY pc.clicks DESC, pc.city_name) AS rn,
         (pc.clicks * 100) // g.total AS pct
  FROM pc JOIN g USING (area, product_name)
), remark AS (
  SELECT area, product_name,
         string_agg(city_name || ' ' || CAST(pct AS VARCHAR) || '%', ', ' ORDER BY rn) AS shown,
         sum(pct) AS shown_pct
  FROM top2 WHERE rn <= 2 GROUP BY 1, 2
)
SELECT r.area, r.product_name, CAST(r.total AS BIGINT) AS click_count,
       m.shown || CASE WHEN r.n_cities > 2 THEN ', 其他 ' || CAST(100 - m.shown_pct AS VARCHAR) || '%' ELSE '' END
         AS city_remark,
       r.rnk AS rank
FROM ranked r JOIN remark m USING (area, product_name)
WHERE r.rnk <= 3
