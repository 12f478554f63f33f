-- The two largest valid line amounts per course.
WITH v AS (
  SELECT courseid, TRY_CAST(trim(sellmoney) AS DECIMAL(18,2)) AS sellmoney FROM cart_lines
), r AS (
  SELECT courseid, CAST(row_number() OVER (PARTITION BY courseid ORDER BY sellmoney DESC) AS INTEGER) AS rank,
         sellmoney
  FROM v WHERE sellmoney IS NOT NULL
)
SELECT * FROM r WHERE rank <= 2
