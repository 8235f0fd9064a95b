-- The rejected candidates of the star by their first fault: numbers, then required columns, then
-- lengths, each in the order of the column names.
-- uses: songplay_candidates, user_candidates, song_candidates, artist_candidates
WITH faults(table_name, fault) AS (
    SELECT 'songplays', CASE
        WHEN level IS NULL THEN 'missing_value level'
        WHEN user_id IS NULL THEN 'missing_value user_id'
        WHEN strlen(artist_id) > 100 THEN 'too_long artist_id'
        WHEN strlen(level) > 100 THEN 'too_long level'
        WHEN strlen(location) > 100 THEN 'too_long location'
        WHEN strlen(song_id) > 100 THEN 'too_long song_id'
        ELSE 'too_long user_agent' END
    FROM songplay_candidates WHERE NOT accepted
    UNION ALL
    SELECT 'users', CASE
        WHEN strlen(first_name) > 100 THEN 'too_long first_name'
        WHEN strlen(gender) > 30 THEN 'too_long gender'
        WHEN strlen(last_name) > 100 THEN 'too_long last_name'
        ELSE 'too_long level' END
    FROM user_candidates WHERE NOT accepted
    UNION ALL
    SELECT 'songs', CASE
        WHEN duration IS NULL THEN 'missing_value duration'
        WHEN title IS NULL THEN 'missing_value title'
        WHEN year IS NULL THEN 'missing_value year'
        WHEN strlen(artist_id) > 100 THEN 'too_long artist_id'
        WHEN strlen(song_id) > 100 THEN 'too_long song_id'
        ELSE 'too_long title' END
    FROM song_candidates WHERE NOT accepted
    UNION ALL
    SELECT 'artists', CASE
        WHEN latitude IS NULL AND coordinates[1] IS NOT NULL THEN 'bad_value latitude'
        WHEN longitude IS NULL AND coordinates[2] IS NOT NULL THEN 'bad_value longitude'
        WHEN strlen(artist_id) > 100 THEN 'too_long artist_id'
        WHEN strlen(location) > 500 THEN 'too_long location'
        ELSE 'too_long name' END
    FROM artist_candidates WHERE NOT accepted
)
SELECT table_name, split_part(fault, ' ', 1) AS reason, split_part(fault, ' ', 2) AS column_name,
       count(*) AS rejected_rows
FROM faults
GROUP BY ALL
