-- The rows offered to the songs dimension, and whether it takes each.
SELECT DISTINCT song_id, title, artist_id, year, duration,
       coalesce(strlen(title) <= 500 AND greatest(strlen(song_id), strlen(artist_id)) <= 100
                AND year IS NOT NULL AND duration IS NOT NULL, false) AS accepted
FROM staging_songs
