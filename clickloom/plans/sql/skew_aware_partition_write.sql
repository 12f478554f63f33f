-- Rows per written (dt, dn) partition of the cart table.
SELECT dt, dn, count(*) AS row_count FROM cart_lines GROUP BY dt, dn
