-- Typed requests from lines of exactly 10 fields ('-' in fields 1 and 2) with a valid time, zone, status and byte count.
WITH f AS (SELECT log_file, string_split(line, ' ') AS f FROM access_log_lines)
SELECT log_file, f[1] AS ip,
       try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')
         - (CASE WHEN f[5][1] = '-' THEN -1 ELSE 1 END)
           * (CAST(f[5][2:3] AS INTEGER) * INTERVAL 1 HOUR + CAST(f[5][4:5] AS INTEGER) * INTERVAL 1 MINUTE) AS ts,
       f[6] AS method, f[7] AS path, f[8] AS protocol, TRY_CAST(f[9] AS INTEGER) AS status,
       TRY_CAST(f[10] AS BIGINT) AS bytes
FROM f
WHERE len(f) = 10 AND f[2] = '-' AND f[3] = '-'
  AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
  AND regexp_full_match(f[5], '[+-][0-9]{4}')
  AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[10], '-?[0-9]+') AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL
