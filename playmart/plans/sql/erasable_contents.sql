-- The stored rows, rejected rows and daily sums of a warehouse built from the staged data.
-- uses: songplay_candidates, user_candidates, songs, artists, start_times, distinct_plays
SELECT 'staging_events' AS item, count(*) AS amount FROM staging_events
UNION ALL SELECT 'songplays', count(*) FROM songplay_candidates WHERE accepted
UNION ALL SELECT 'songplays_rejected', count(*) FROM songplay_candidates WHERE NOT accepted
UNION ALL SELECT 'users', count(*) FROM user_candidates WHERE accepted
UNION ALL SELECT 'users_rejected', count(*) FROM user_candidates WHERE NOT accepted
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'time', count(*) FROM start_times
UNION ALL SELECT 'daily_plays', count(*) FROM distinct_plays
UNION ALL SELECT 'daily_listeners', count(DISTINCT (played_at::DATE, userid)) FROM distinct_plays
UNION ALL SELECT 'daily_sessions', count(DISTINCT (played_at::DATE, userid, sessionid))
          FROM distinct_plays
