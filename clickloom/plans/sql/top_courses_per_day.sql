-- Per (dt, dn), the three courses with the most valid line money, ties by course id.
WITH s AS (
  SELECT dt, dn, courseid, CAST(sum(TRY_CAST(trim(sellmoney) AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS sales
  FROM cart_lines GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dt, dn ORDER BY sales DESC, courseid) AS INTEGER) AS rank
  FROM s WHERE sales IS NOT NULL
)
SELECT * FROM r WHERE rank <= 3
