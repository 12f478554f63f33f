-- Sum of valid line money per course over cart lines matching a catalog row on (courseid, dt, dn).
SELECT c.courseid, k.coursename, CAST(sum(TRY_CAST(trim(c.sellmoney) AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS totalsell
FROM cart_lines c JOIN course_catalog k ON c.courseid = k.courseid AND c.dt = k.dt AND c.dn = k.dn
GROUP BY 1, 2
