-- What becomes of each log file when files are loaded whole or not at all.
-- uses: delivered_lines, loaded_events
SELECT file_path, count(*) AS line_count, count(*) - count(line) AS blank_lines,
       count(line) - count(ts) AS bad_lines,
       min(line_no) FILTER (line IS NOT NULL AND ts IS NULL) AS first_bad_line,
       if(bad_lines > 0, 'failed', 'loaded') AS status,
       if(bad_lines > 0, 0, count(ts)) AS stored_rows
FROM log_lines
LEFT JOIN (FROM delivered_lines WHERE source = 'log') USING (file_path, line_no)
LEFT JOIN loaded_events USING (file_path, line_no)
GROUP BY file_path
