-- The versions of each spelling that has several.
SELECT artist_name, title, song_id, artist_id,
       count(*) OVER (PARTITION BY artist_name, title) AS versions, count(*) AS catalog_rows,
       (SELECT count(*) FROM staging_events
        WHERE page = 'NextSong' AND artist = artist_name AND song = title) AS event_rows
FROM staging_songs
WHERE artist_name IS NOT NULL AND title IS NOT NULL
GROUP BY artist_name, title, song_id, artist_id
QUALIFY versions > 1
