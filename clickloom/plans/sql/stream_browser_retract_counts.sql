-- For a browser with N rows: additions of 1..N and retractions of 1..N-1.
WITH n AS (SELECT browser, count(*) AS n FROM web_visits GROUP BY browser)
SELECT browser, k AS visit_count, true AS is_add FROM n, range(1, n + 1) AS t(k)
UNION ALL
SELECT browser, k, false FROM n, range(1, n) AS t(k)
