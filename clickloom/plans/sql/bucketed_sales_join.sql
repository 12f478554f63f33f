-- Cart lines with payments on orderid only, then courses on courseid only; dt, dn from the catalog.
SELECT c.courseid, k.coursename, k.status, k.pointlistid, k.majorid, k.chapterid, k.chaptername, k.edusubjectid,
       k.edusubjectname, k.teacherid, k.teachername, k.coursemanager, k.money, c.orderid, c.discount AS cart_discount,
       c.sellmoney, c.createtime AS cart_createtime, p.discount AS pay_discount, p.paymoney,
       p.createtime AS pay_createtime, k.dt, k.dn
FROM cart_lines c
LEFT JOIN course_payments p ON c.orderid = p.orderid
LEFT JOIN course_catalog k ON c.courseid = k.courseid
