-- Per 10-minute event-time window: pv and distinct uids of messages not behind the per-message watermark
-- (greatest event time of earlier valid messages in (published_at, msg_offset) order, minus 5 s).
WITH m AS (
  SELECT DISTINCT msg_offset, published_at, value FROM page_log_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.reqtime') IN ('BIGINT', 'UBIGINT')
), e AS (
  SELECT msg_offset, published_at,
         make_timestamp((CAST(json_extract(value, '$.reqtime') AS BIGINT) // 1000) * 1000000) AS et,
         CASE WHEN json_type(value, '$.uid') NOT IN ('NULL') THEN json_extract_string(value, '$.uid') END AS uid
  FROM m
), w AS (
  SELECT *, max(et) OVER (ORDER BY published_at, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         (epoch_us(et) // 600000000) * 600000000 AS ws
  FROM e
)
SELECT strftime(make_timestamp(ws), '%Y%m%d%H%M') AS ts, 'all' AS channel_id, count(uid) AS pv, count(DISTINCT uid) AS uv
FROM w
WHERE before IS NULL OR make_timestamp(ws + 600000000) > before - INTERVAL 5 SECOND
GROUP BY ws
