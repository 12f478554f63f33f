-- Payments of orders odid-9999000..odid-9999999 right-joined to every cart line on orderid.
SELECT c.orderid, c.courseid, c.sellmoney, c.dt AS cart_dt, c.dn AS cart_dn, p.paymoney,
       p.createtime AS pay_createtime, p.dt AS pay_dt, p.dn AS pay_dn
FROM (SELECT * FROM course_payments WHERE orderid BETWEEN 'odid-9999000' AND 'odid-9999999') p
RIGHT JOIN cart_lines c ON p.orderid = c.orderid
