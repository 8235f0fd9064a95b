-- Each table's declaration, and its rows before and after a reset.
SELECT *, 0::BIGINT AS rows_after
FROM (VALUES
    ('staging_events', 19, 3, 'sessionid', 'sessionid', (SELECT count(*) FROM staging_events)),
    ('staging_songs', 10, 2, 'artist_id', 'artist_id', (SELECT count(*) FROM staging_songs)),
    ('songplays', 9, 7, 'songplay_id', 'user_id', 0),
    ('users', 5, 1, 'user_id', 'all', 0),
    ('songs', 5, 5, 'song_id', NULL, 0),
    ('artists', 5, 1, 'artist_id', 'all', 0),
    ('time', 7, 1, 'start_time', 'all', 0)
) AS tables(table_name, column_count, required_columns, sort_key, distribution, rows_before)
