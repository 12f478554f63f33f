-- Per (dt, dn) of either table: cart lines, orders, paid orders, sales and payment totals.
WITH c AS (
  SELECT dt, dn, count(*) AS cart_lines_count, count(DISTINCT orderid) AS orders,
         CAST(sum(TRY_CAST(trim(sellmoney) AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS sell_total
  FROM cart_lines GROUP BY dt, dn
), p AS (
  SELECT dt, dn, CAST(sum(TRY_CAST(trim(paymoney) AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS pay_total
  FROM course_payments GROUP BY dt, dn
), paid AS (
  SELECT dt, dn, count(*) AS paid_orders FROM (
    SELECT DISTINCT orderid, dt, dn FROM cart_lines c
    WHERE EXISTS (SELECT 1 FROM course_payments p WHERE p.orderid = c.orderid AND p.dt = c.dt AND p.dn = c.dn)
  ) GROUP BY dt, dn
)
SELECT coalesce(c.dt, p.dt) AS dt, coalesce(c.dn, p.dn) AS dn, coalesce(c.cart_lines_count, 0) AS cart_lines_count,
       coalesce(c.orders, 0) AS orders, coalesce(paid.paid_orders, 0) AS paid_orders, c.sell_total, p.pay_total
FROM c FULL OUTER JOIN p ON c.dt = p.dt AND c.dn = p.dn
LEFT JOIN paid ON paid.dt = coalesce(c.dt, p.dt) AND paid.dn = coalesce(c.dn, p.dn)
