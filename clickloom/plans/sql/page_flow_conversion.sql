-- Single-step conversion along pages 1..7: adjacent moves a->a+1 within sessions over visits to a.
WITH kept AS (
  SELECT session_id, page_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM user_actions
  WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), pairs AS (
  SELECT page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id NULLS LAST) AS to_page
  FROM kept
), moves AS (
  SELECT from_page, to_page, count(*) AS moves FROM pairs
  WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1 GROUP BY 1, 2
), visits AS (
  SELECT page_id AS from_page, count(*) AS visits FROM kept WHERE page_id BETWEEN 1 AND 6 GROUP BY 1
)
SELECT m.from_page, m.to_page, m.moves, v.visits, CAST(m.moves AS DOUBLE) / v.visits AS conversion_rate
FROM moves m JOIN visits v USING (from_page)
