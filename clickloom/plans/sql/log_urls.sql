-- Request path (field 6 from 0) of every access-log line with at least 7 space-separated fields.
SELECT log_file, string_split(line, ' ')[7] AS url FROM access_log_lines WHERE len(string_split(line, ' ')) >= 7
