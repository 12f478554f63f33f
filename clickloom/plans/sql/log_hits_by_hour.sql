-- Requests per hour of day over lines whose field 3 is an exact dd/MM/yyyy:HH:mm:ss time.
WITH f AS (SELECT string_split(line, ' ') AS f FROM access_log_lines)
SELECT substr(f[4], 12, 2) AS hour, count(*) AS hits FROM f
WHERE len(f) >= 4 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
GROUP BY 1
