-- For each line that is a JSON object and each staging column: the value as text, with numbers as
-- written, and its fault if it has one.
-- uses: delivered_lines
WITH staging_columns AS (
    SELECT 'log' AS source, json_path[4:-3] AS json_key,
           ['artist', 'auth', 'firstname', 'gender', 'iteminsession', 'lastname', 'length', 'level',
            'location', 'method', 'page', 'registration', 'sessionid', 'song', 'status', 'ts',
            'useragent', 'userid'][column_no] AS name
    FROM log_paths
    UNION ALL
    SELECT 'song', name, name
    FROM unnest(['num_songs', 'artist_id', 'artist_latitude', 'artist_longitude', 'artist_location',
                 'artist_name', 'song_id', 'title', 'duration', 'year']) AS names(name)
), quoted AS (
    SELECT source, file_path, line_no, array_to_string([
        if(regexp_matches(token, '^[-0-9]'), '"' || token || '"', token)
        FOR token IN regexp_extract_all(line, '"(?:[^"\\]|\\.)*"|[-0-9][-+.eE0-9]*|[^-"0-9]+')
    ], '') AS line
    FROM delivered_lines
    WHERE is_object
), members AS (
    SELECT source, file_path, line_no, member.key AS json_key,
           last(member.value ->> '$' ORDER BY member.id) AS text
    FROM quoted, json_each(line) AS member
    GROUP BY ALL
)
SELECT source, file_path, line_no, name,
       name IN ('sessionid', 'ts', 'userid', 'status', 'num_songs', 'year', 'duration') AS is_numeric,
       if(is_numeric, nullif(text, ''), text) AS value,
       CASE
           WHEN value IS NULL
               THEN if(name IN ('sessionid', 'ts', 'song_id', 'artist_id'), 'missing_value', NULL)
           WHEN NOT is_numeric THEN NULL
           WHEN name = 'duration' THEN if(
               regexp_full_match(value, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?')
               AND TRY_CAST(value AS DECIMAL(9, 0)) IS NOT NULL, NULL, 'bad_value')
           WHEN NOT regexp_full_match(value, '-?[0-9]+') OR TRY_CAST(value AS BIGINT) IS NULL
               THEN 'bad_value'
           WHEN name IN ('status', 'num_songs', 'year') AND TRY_CAST(value AS INT) IS NULL
               THEN 'bad_value'
       END AS fault
FROM delivered_lines
JOIN staging_columns USING (source)
LEFT JOIN members USING (source, file_path, line_no, json_key)
WHERE is_object
