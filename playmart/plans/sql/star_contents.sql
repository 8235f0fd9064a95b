-- What each table of the star holds after a build.
-- uses: songplay_candidates, user_candidates, song_candidates, artist_candidates, start_times
WITH candidates(table_name, accepted, key, nulls) AS (
    SELECT 'songplays', accepted, (row_number() OVER ())::TEXT, 2 - list_count([location, user_agent])
    FROM songplay_candidates
    UNION ALL
    SELECT 'users', accepted, user_id, 4 - list_count([first_name, last_name, gender, level])
    FROM user_candidates
    UNION ALL
    SELECT 'songs', accepted, song_id, 0 FROM song_candidates
    UNION ALL
    SELECT 'artists', accepted, artist_id,
           4 - list_count([name, location]) - list_count([latitude, longitude])
    FROM artist_candidates
    UNION ALL
    SELECT 'time', true, start_time::TEXT, 0 FROM start_times
    UNION ALL
    SELECT unnest(['songplays', 'users', 'songs', 'artists', 'time']), NULL, NULL, NULL
)
SELECT table_name, count(*) FILTER (accepted) AS stored_rows,
       count(*) FILTER (NOT accepted) AS rejected_rows,
       count(DISTINCT key) FILTER (accepted) AS distinct_keys,
       coalesce(sum(nulls) FILTER (accepted), 0)::BIGINT AS null_cells
FROM candidates
GROUP BY ALL
