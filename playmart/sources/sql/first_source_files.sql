-- The first three files under each source prefix.
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY file_path)::INT AS position, file_path
FROM (SELECT file_path FROM song_lines UNION SELECT file_path FROM log_lines)
JOIN (VALUES ('song_data'), ('log_data')) AS prefixes(prefix) ON starts_with(file_path, prefix)
QUALIFY position <= 3
