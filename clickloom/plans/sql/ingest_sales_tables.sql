-- Rows per (dt, dn) of each stored sales table.
SELECT 'course_catalog' AS table_name, dt, dn, count(*) AS row_count FROM course_catalog GROUP BY dt, dn
UNION ALL SELECT 'cart_lines', dt, dn, count(*) FROM cart_lines GROUP BY dt, dn
UNION ALL SELECT 'course_payments', dt, dn, count(*) FROM course_payments GROUP BY dt, dn
