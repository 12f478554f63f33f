-- Truncated discount-weighted average of the whole part of line prices, per course.
WITH v AS (
  SELECT courseid, CAST(trunc(TRY_CAST(trim(sellmoney) AS DECIMAL(30,6))) AS BIGINT) AS v,
         CAST(round(TRY_CAST(trim(discount) AS DECIMAL(30,6)) * 100) AS BIGINT) AS w
  FROM cart_lines
), s AS (
  SELECT courseid, sum(v * w) FILTER (WHERE v IS NOT NULL AND w IS NOT NULL) AS vw,
         sum(w) FILTER (WHERE v IS NOT NULL AND w IS NOT NULL) AS sw
  FROM v GROUP BY courseid
)
SELECT courseid, CAST(CASE WHEN sw <> 0 THEN trunc(vw / sw) END AS BIGINT) AS avg_price FROM s
