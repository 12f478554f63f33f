-- One typed row per offset whose message is a JSON object.
WITH m AS (
  SELECT DISTINCT msg_offset, published_at, value FROM page_log_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT msg_offset, published_at AT TIME ZONE 'UTC' AS published_at,
  json_extract_string(value, '$.ext') AS ext, json_extract_string(value, '$.os') AS os,
  json_extract_string(value, '$.agent_id') AS agent_id, json_extract_string(value, '$.openid') AS openid,
  json_extract_string(value, '$.ctx') AS ctx, json_extract_string(value, '$.ip') AS ip,
  json_extract_string(value, '$.network') AS network, json_extract_string(value, '$.uid') AS uid,
  json_extract_string(value, '$.admin_id') AS admin_id, json_extract_string(value, '$.host') AS host,
  json_extract_string(value, '$.referral_id') AS referral_id, json_extract_string(value, '$.theme') AS theme,
  json_extract_string(value, '$.tag') AS tag, json_extract_string(value, '$.page') AS page,
  json_extract_string(value, '$.track') AS track, json_extract_string(value, '$.channel_id') AS channel_id,
  json_extract_string(value, '$.map_json') AS map_json, json_extract_string(value, '$.vt') AS vt,
  json_extract_string(value, '$.ua') AS ua, json_extract_string(value, '$.domain') AS domain,
  CASE WHEN json_type(value, '$.reqtime') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.reqtime') AS BIGINT) END AS reqtime,
  CASE WHEN json_type(value, '$.reqtime') IN ('BIGINT', 'UBIGINT')
       THEN make_timestamp((CAST(json_extract(value, '$.reqtime') AS BIGINT) // 1000) * 1000000) END AS event_ts
FROM m
