-- Per province (area field), the three most-clicked ads over valid, de-duplicated messages.
WITH p AS (SELECT msg_offset, published_at, string_split(value, ' ') AS f FROM ad_click_messages),
v AS (
  SELECT DISTINCT msg_offset, published_at, TRY_CAST(f[1] AS BIGINT) AS event_ms, f[2] AS area, f[3] AS city,
         TRY_CAST(f[4] AS BIGINT) AS user_id, TRY_CAST(f[5] AS BIGINT) AS ad_id
  FROM p
  WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
),
c AS (SELECT area AS province, ad_id, count(*) AS clicks FROM v GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank FROM c)
SELECT province, ad_id, clicks, rank FROM r WHERE rank <= 3
