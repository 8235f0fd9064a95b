-- The catalogue lines that are not valid UTF-8.
-- uses: repaired_song_lines
SELECT file_path, line_no, list_sum(bad)::INT AS bad_bytes,
       coalesce(list_sum([length(s) // 2 FOR s IN sequences[:list_position(bad, 1) - 1]]), 0)::INT
           AS first_bad_offset,
       line AS repaired_line
FROM (SELECT *, [(length(s) = 2 AND s >= '80')::INT FOR s IN sequences] AS bad FROM repaired_song_lines)
WHERE list_contains(bad, 1)
