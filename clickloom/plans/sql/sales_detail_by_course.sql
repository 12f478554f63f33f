-- Every catalog row with its cart lines on courseid only, then payments on orderid only.
SELECT k.courseid, k.coursename, k.status, k.pointlistid, k.majorid, k.chapterid, k.chaptername, k.edusubjectid,
       k.edusubjectname, k.teacherid, k.teachername, k.coursemanager, k.money, c.orderid, c.discount AS cart_discount,
       c.sellmoney, c.createtime AS cart_createtime, p.discount AS pay_discount, p.paymoney,
       p.createtime AS pay_createtime, k.dt, k.dn
FROM course_catalog k
LEFT JOIN cart_lines c ON k.courseid = c.courseid
LEFT JOIN course_payments p ON c.orderid = p.orderid
