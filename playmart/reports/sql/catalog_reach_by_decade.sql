-- How many songs of each decade get played.
-- uses: songplays, songs
SELECT decade, count(DISTINCT song_id) AS songs,
       count(DISTINCT song_id) FILTER (user_id IS NOT NULL) AS played_songs, count(user_id) AS plays,
       played_songs / count(DISTINCT song_id) AS reach
FROM (SELECT song_id, if(max(year) > 0, max(year) // 10 * 10, 0) AS decade FROM songs GROUP BY ALL)
LEFT JOIN songplays USING (song_id)
GROUP BY decade
