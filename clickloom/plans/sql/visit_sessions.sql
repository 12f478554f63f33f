-- Sessions of each cookie, a new one after more than 30 minutes without a page.
WITH visits AS (SELECT DISTINCT * FROM web_visits),
marked AS (
  SELECT *, coalesce(open_time > lag(open_time) OVER (PARTITION BY cookie_id ORDER BY open_time) + INTERVAL 30 MINUTE,
                     true) AS begins
  FROM visits
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY cookie_id ORDER BY open_time
                                                 RANGE UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT cookie_id, min(open_time) AS session_start, max(open_time) AS session_end, count(*) AS views,
       count(DISTINCT page_url) AS pages,
       first(page_url ORDER BY open_time, page_url) FILTER (WHERE page_url IS NOT NULL) AS entry_page
FROM numbered GROUP BY cookie_id, session
