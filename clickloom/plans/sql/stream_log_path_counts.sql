-- Requests per path (field 6) over lines with at least 7 fields.
SELECT string_split(line, ' ')[7] AS path, count(*) AS hits FROM access_log_lines
WHERE len(string_split(line, ' ')) >= 7 GROUP BY 1
