-- Every order of the cart or the payments, with counts and totals of both sides.
WITH c AS (
  SELECT orderid, count(*) AS n, CAST(sum(TRY_CAST(trim(sellmoney) AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total
  FROM (SELECT DISTINCT * FROM cart_lines) GROUP BY orderid
), p AS (
  SELECT orderid, count(*) AS n, CAST(sum(TRY_CAST(trim(paymoney) AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total
  FROM (SELECT DISTINCT * FROM course_payments) GROUP BY orderid
)
SELECT orderid, coalesce(c.n, 0) AS lines, coalesce(p.n, 0) AS payments, c.total AS cart_total, p.total AS pay_total,
       CASE WHEN c.n IS NULL THEN 'no_cart' WHEN p.n IS NULL THEN 'unpaid' WHEN p.n > 1 THEN 'paid_again' ELSE 'paid' END
         AS status
FROM c FULL JOIN p USING (orderid)
