-- The cart lines, unchanged.
SELECT * FROM cart_lines
