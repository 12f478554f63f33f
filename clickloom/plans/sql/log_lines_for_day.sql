-- Lines whose field 3 starts with 05/03/2024.
SELECT log_file, line FROM access_log_lines
WHERE len(string_split(line, ' ')) >= 4 AND starts_with(string_split(line, ' ')[4], '05/03/2024')
