-- The lines of both sources that are not blank, and whether each is one JSON object.
-- uses: repaired_song_lines
SELECT *, json_valid(line) AND regexp_matches(line, '^\s*\{') AS is_object
FROM (
    SELECT 'log' AS source, file_path, line_no, delivered_at, raw_line AS line FROM log_lines
    UNION ALL
    SELECT 'song', file_path, line_no, delivered_at, line FROM repaired_song_lines
)
WHERE NOT regexp_full_match(line, '[ \t\r\n]*')
