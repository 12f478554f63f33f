-- Rows per (dt, dn) of the bucketed cart and payment tables.
SELECT 'cart_lines' AS table_name, dt, dn, count(*) AS row_count FROM cart_lines GROUP BY dt, dn
UNION ALL SELECT 'course_payments', dt, dn, count(*) FROM course_payments GROUP BY dt, dn
