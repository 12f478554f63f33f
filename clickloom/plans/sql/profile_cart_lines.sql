-- Per cart column: rows, NULLs, distinct values, extremes as text and the longest text form.
WITH t AS (SELECT * FROM cart_lines)
SELECT 'courseid' AS column_name, count(*) AS row_count, count(*) - count(courseid) AS null_count,
       count(DISTINCT courseid) AS distinct_count, CAST(min(courseid) AS VARCHAR) AS min_value,
       CAST(max(courseid) AS VARCHAR) AS max_value, CAST(max(length(CAST(courseid AS VARCHAR))) AS INTEGER) AS max_length
FROM t
UNION ALL SELECT 'orderid', count(*), count(*) - count(orderid), count(DISTINCT orderid), min(orderid), max(orderid), CAST(max(length(orderid)) AS INTEGER) FROM t
UNION ALL SELECT 'coursename', count(*), count(*) - count(coursename), count(DISTINCT coursename), min(coursename), max(coursename), CAST(max(length(coursename)) AS INTEGER) FROM t
UNION ALL SELECT 'discount', count(*), count(*) - count(discount), count(DISTINCT discount), min(discount), max(discount), CAST(max(length(discount)) AS INTEGER) FROM t
UNION ALL SELECT 'sellmoney', count(*), count(*) - count(sellmoney), count(DISTINCT sellmoney), min(sellmoney), max(sellmoney), CAST(max(length(sellmoney)) AS INTEGER) FROM t
UNION ALL SELECT 'createtime', count(*), count(*) - count(createtime), count(DISTINCT createtime), min(createtime), max(createtime), CAST(max(length(createtime)) AS INTEGER) FROM t
UNION ALL SELECT 'dt', count(*), count(*) - count(dt), count(DISTINCT dt), min(dt), max(dt), CAST(max(length(dt)) AS INTEGER) FROM t
UNION ALL SELECT 'dn', count(*), count(*) - count(dn), count(DISTINCT dn), min(dn), max(dn), CAST(max(length(dn)) AS INTEGER) FROM t
