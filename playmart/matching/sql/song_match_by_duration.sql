-- For each matching play, the song closest to its length.
WITH measured AS (
    SELECT *, if(regexp_full_match(length, '[0-9]+(\.[0-9]+)?'),
                 nullif(TRY_CAST(length AS DOUBLE), 0), NULL) AS seconds
    FROM staging_events
    WHERE page = 'NextSong'
)
SELECT staging_events_id, song_id, artist_id, abs(seconds - duration) AS gap_seconds,
       count(DISTINCT song_id) OVER play AS candidates
FROM measured JOIN staging_songs ON artist = artist_name AND song = title
WINDOW play AS (PARTITION BY staging_events_id)
QUALIFY row_number() OVER (play ORDER BY gap_seconds NULLS LAST, song_id, artist_id) = 1
