-- Six catalog-to-cart joins with the filter in ON or in WHERE.
WITH l AS (SELECT courseid, coursename, dt, dn FROM course_catalog),
     r AS (SELECT courseid, coursename, dt, dn FROM cart_lines)
SELECT 'inner_on' AS variant, l.courseid AS l_courseid, l.coursename AS l_coursename, r.courseid AS r_courseid,
       r.coursename AS r_coursename
FROM l JOIN r ON l.courseid = r.courseid AND l.dt = r.dt AND l.dn = r.dn AND l.courseid < 2
UNION ALL
SELECT 'inner_where', l.courseid, l.coursename, r.courseid, r.coursename
FROM l JOIN r ON l.courseid = r.courseid AND l.dt = r.dt AND l.dn = r.dn WHERE l.courseid < 2
UNION ALL
SELECT 'left_on_left', l.courseid, l.coursename, r.courseid, r.coursename
FROM l LEFT JOIN r ON l.courseid = r.courseid AND l.dt = r.dt AND l.dn = r.dn AND l.courseid < 2
UNION ALL
SELECT 'left_where_left', l.courseid, l.coursename, r.courseid, r.coursename
FROM l LEFT JOIN r ON l.courseid = r.courseid AND l.dt = r.dt AND l.dn = r.dn WHERE l.courseid < 2
UNION ALL
SELECT 'left_on_right', l.courseid, l.coursename, r.courseid, r.coursename
FROM l LEFT JOIN r ON l.courseid = r.courseid AND l.dt = r.dt AND l.dn = r.dn AND r.courseid < 2
UNION ALL
SELECT 'left_where_right', l.courseid, l.coursename, r.courseid, r.coursename
FROM l LEFT JOIN r ON l.courseid = r.courseid AND l.dt = r.dt AND l.dn = r.dn WHERE r.courseid < 5
