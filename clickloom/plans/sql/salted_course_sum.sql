-- Sales money per course (the two-stage salted sum must equal it).
SELECT courseid, CAST(sum(TRY_CAST(trim(sellmoney) AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS totalsell
FROM cart_lines GROUP BY 1
