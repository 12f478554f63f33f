-- Payment money per course for order odid-1000000, once per (cart line, payment) pair.
SELECT c.courseid, CAST(sum(TRY_CAST(trim(p.paymoney) AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS coursepay
FROM cart_lines c JOIN course_payments p ON c.orderid = p.orderid
WHERE c.orderid = 'odid-1000000'
GROUP BY 1
