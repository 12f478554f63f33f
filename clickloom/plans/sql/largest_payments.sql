-- The ten largest valid payments, ranked by money, then orderid and createtime.
WITH v AS (
  SELECT orderid, TRY_CAST(trim(paymoney) AS DECIMAL(18,2)) AS paymoney, createtime, dt, dn FROM course_payments
)
SELECT CAST(row_number() OVER (ORDER BY paymoney DESC, orderid, createtime) AS INTEGER) AS rank,
       orderid, paymoney, createtime, dt, dn
FROM v WHERE paymoney IS NOT NULL
ORDER BY paymoney DESC, orderid, createtime LIMIT 10
