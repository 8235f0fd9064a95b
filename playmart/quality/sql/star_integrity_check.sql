-- Repeated and unused keys, orphan facts and join size of each dimension.
-- uses: songplays, users, songs, artists, start_times
WITH members(dimension, key) AS (
    SELECT 'users', user_id FROM users
    UNION ALL SELECT 'songs', song_id FROM songs
    UNION ALL SELECT 'artists', artist_id FROM artists
    UNION ALL SELECT 'time', start_time::TEXT FROM start_times
), facts(dimension, key) AS (
    SELECT unnest(['users', 'songs', 'artists', 'time']),
           unnest([user_id, song_id, artist_id, start_time::TEXT])
    FROM songplays
), repeated AS (
    SELECT dimension, key FROM members GROUP BY ALL HAVING count(*) > 1
)
SELECT name AS dimension,
       (SELECT count(*) FROM members WHERE dimension = name) AS dimension_rows,
       (SELECT count(*) FROM repeated WHERE dimension = name) AS repeated_keys,
       (SELECT count(DISTINCT key) FROM members ANTI JOIN facts USING (dimension, key)
        WHERE dimension = name) AS unused_keys,
       (SELECT count(*) FROM facts ANTI JOIN members USING (dimension, key)
        WHERE dimension = name) AS orphan_facts,
       (SELECT count(*) FROM facts JOIN members USING (dimension, key)
        WHERE dimension = name) AS joined_rows
FROM unnest(['users', 'songs', 'artists', 'time']) AS dimensions(name)
