-- Each table's rows, null cells and distinct sort keys, before and after the delivery is staged.
-- uses: star_contents, loaded_events, loaded_songs
WITH staged AS (
    SELECT 'staging_events' AS table_name, file_path, sessionid::TEXT AS key,
           18 - list_count([artist, auth, firstname, gender, iteminsession, lastname, length, level,
                            location, method, page, registration, song, useragent])
              - list_count([sessionid, status, ts, userid]) AS nulls
    FROM (FROM staging_events UNION ALL BY NAME FROM loaded_events)
    UNION ALL
    SELECT 'staging_songs', file_path, artist_id,
           10 - list_count([artist_id, artist_latitude, artist_longitude, artist_location,
                            artist_name, song_id, title]) - list_count([num_songs, duration, year])
    FROM (FROM staging_songs UNION ALL BY NAME FROM loaded_songs)
    UNION ALL
    SELECT unnest(['staging_events', 'staging_songs']), NULL, NULL, 0
), stages(stage) AS (VALUES ('built'), ('loaded'))
SELECT stage, table_name, count(key) AS row_count, sum(nulls)::BIGINT AS null_cells,
       count(DISTINCT key) AS distinct_keys
FROM staged JOIN stages ON stage = 'loaded' OR file_path IS NULL
GROUP BY ALL
UNION ALL
SELECT stage, table_name, stored_rows, null_cells, distinct_keys FROM star_contents, stages
