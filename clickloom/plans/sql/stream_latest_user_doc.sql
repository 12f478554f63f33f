-- Per non-empty string uid, the message with the greatest reqtime (missing lowest), then greatest offset.
WITH m AS (
  SELECT DISTINCT msg_offset, value FROM page_log_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.uid') = 'VARCHAR'
    AND json_extract_string(value, '$.uid') <> ''
), r AS (
  SELECT json_extract_string(value, '$.uid') AS uid,
         CASE WHEN json_type(value, '$.reqtime') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.reqtime') AS BIGINT) END AS reqtime,
         msg_offset, value AS doc
  FROM m
)
SELECT uid, reqtime, msg_offset, doc FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY coalesce(reqtime, -9223372036854775808) DESC, msg_offset DESC) AS rn FROM r
) WHERE rn = 1
