-- The played spellings that the catalogue does not have.
SELECT artist, song,
       CASE WHEN artist IS NULL OR song IS NULL THEN 'null_key'
            WHEN artist IN (SELECT artist_name FROM staging_songs) THEN 'unknown_title'
            ELSE 'unknown_artist' END AS reason,
       count(*) AS event_rows, count(DISTINCT userid) AS listeners,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM staging_events ANTI JOIN staging_songs ON artist = artist_name AND song = title
WHERE page = 'NextSong'
GROUP BY artist, song
