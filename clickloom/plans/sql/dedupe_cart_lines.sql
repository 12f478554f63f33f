-- Distinct cart lines.
SELECT DISTINCT * FROM cart_lines
