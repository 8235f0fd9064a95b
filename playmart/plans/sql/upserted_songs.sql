-- One row per song after the delivery, with what happened to each.
-- uses: songs, loaded_songs
WITH known AS (
    SELECT DISTINCT ON (song_id) * FROM songs
    ORDER BY year DESC, duration DESC, title DESC, artist_id DESC
), incoming AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
    FROM loaded_songs JOIN song_lines USING (file_path, line_no)
    WHERE strlen(title) <= 500 AND strlen(song_id) <= 100 AND strlen(artist_id) <= 100
      AND year IS NOT NULL AND duration IS NOT NULL
    ORDER BY delivered_at DESC, file_path DESC, line_no DESC
)
SELECT *, 'untouched' AS action FROM known ANTI JOIN incoming USING (song_id)
UNION ALL
SELECT incoming.*, CASE WHEN known.title IS NULL THEN 'inserted'
                        WHEN known = incoming THEN 'confirmed' ELSE 'updated' END
FROM incoming LEFT JOIN known ON known.song_id = incoming.song_id
