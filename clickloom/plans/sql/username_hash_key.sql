-- Polynomial hash over UTF-16 code units wrapped to signed 32 bits, times 12, wrapped again.
WITH cps AS (
  SELECT user_id, username,
         flatten(list_transform(string_split(username, ''), lambda ch:
           CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)]
                ELSE [55296 + ((unicode(ch) - 65536) // 1024), 56320 + ((unicode(ch) - 65536) % 1024)] END)) AS units
  FROM site_users
), h AS (
  SELECT user_id, username,
         CASE WHEN username IS NULL THEN NULL WHEN username = '' THEN 0
              ELSE list_reduce(units, lambda acc, u: (acc * 31 + u) % 4294967296, CAST(0 AS BIGINT)) END AS h
  FROM cps
), s AS (
  SELECT user_id, username, CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS hs FROM h
), k AS (
  SELECT user_id, username, ((hs * 12) % 4294967296 + 4294967296) % 4294967296 AS k FROM s
)
SELECT user_id, username, CAST(CASE WHEN k >= 2147483648 THEN k - 4294967296 ELSE k END AS INTEGER) AS name_key FROM k
