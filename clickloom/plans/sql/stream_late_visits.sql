-- Visits per browser and 10 s event-time window, without rows whose window ended at or before the watermark:
-- the latest open_time of rows received strictly earlier, minus 2 s.
WITH m AS (
  SELECT received_at, max(open_time) AS mx FROM web_visits GROUP BY received_at
), wm AS (
  SELECT received_at, max(mx) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM m
), r AS (
  SELECT v.browser, (epoch_us(v.open_time) // 10000000) * 10000000 AS s, wm.before
  FROM web_visits v JOIN wm USING (received_at)
)
SELECT browser, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, count(*) AS visits
FROM r
WHERE before IS NULL OR make_timestamp(s + 10000000) > CAST(before AS TIMESTAMP) - INTERVAL 2 SECOND
GROUP BY browser, s
