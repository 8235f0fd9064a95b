-- The true number of play events of each song.
SELECT artist, song, count(*) AS event_rows
FROM staging_events
WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY ALL
