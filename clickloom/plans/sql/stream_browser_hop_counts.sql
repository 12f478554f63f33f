-- Non-NULL page views per browser in 10 s event-time windows starting every second.
WITH w AS (
  SELECT browser, page_url, (epoch_us(open_time) // 1000000) * 1000000 - k * 1000000 AS s
  FROM web_visits, range(0, 10) AS t(k)
)
SELECT browser, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, count(page_url) AS views
FROM w GROUP BY browser, s
