-- The rows of the three star tables that depend on events, each as one text.
-- uses: songplays, users, start_times
SELECT 'songplays' AS table_name, to_json(songplays)::TEXT AS content FROM songplays
UNION ALL
SELECT 'users', to_json(users)::TEXT FROM users
UNION ALL
SELECT 'time', start_time::TEXT FROM start_times
