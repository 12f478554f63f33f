-- Cart lines whose order has no payment row.
SELECT * FROM cart_lines c WHERE NOT EXISTS (SELECT 1 FROM course_payments p WHERE p.orderid = c.orderid)
