-- Every cart line with its course on (courseid, dt, dn) and its payment on (orderid, dt, dn).
SELECT c.courseid, k.coursename, k.status, k.pointlistid, k.majorid, k.chapterid, k.chaptername, k.edusubjectid,
       k.edusubjectname, k.teacherid, k.teachername, k.coursemanager, k.money, c.orderid, c.discount AS cart_discount,
       c.sellmoney, c.createtime AS cart_createtime, p.discount AS pay_discount, p.paymoney,
       p.createtime AS pay_createtime, c.dt, c.dn
FROM cart_lines c
LEFT JOIN course_catalog k ON c.courseid = k.courseid AND c.dt = k.dt AND c.dn = k.dn
LEFT JOIN course_payments p ON c.orderid = p.orderid AND c.dt = p.dt AND c.dn = p.dn
