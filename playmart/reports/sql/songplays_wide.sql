-- Each fact with the least matching row of each dimension.
-- uses: songplays, users, songs, artists, start_times
SELECT songplays.*, first_name, last_name, gender, title, song.year AS release_year, duration,
       artist.name AS artist_name, artist.location AS artist_location, hour, week
FROM songplays
LEFT JOIN (SELECT DISTINCT ON (user_id, level) * FROM users
           ORDER BY first_name, last_name, gender) USING (user_id, level)
LEFT JOIN (SELECT DISTINCT ON (song_id, artist_id) * FROM songs
           ORDER BY title, year, duration) AS song USING (song_id, artist_id)
LEFT JOIN (SELECT DISTINCT ON (artist_id) * FROM artists
           ORDER BY name, location) AS artist USING (artist_id)
LEFT JOIN start_times USING (start_time)
