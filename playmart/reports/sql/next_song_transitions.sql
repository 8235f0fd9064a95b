-- The three songs that most often follow each song.
-- uses: distinct_plays
WITH neighbours AS (
    SELECT artist, song, lead(artist) OVER session AS next_artist, lead(song) OVER session AS next_song
    FROM distinct_plays
    WINDOW session AS (PARTITION BY userid, sessionid ORDER BY ts, artist, song)
    QUALIFY artist != next_artist OR song != next_song
)
SELECT artist, song,
       row_number() OVER (leaving ORDER BY transitions DESC, next_artist, next_song)::INT AS position,
       next_artist, next_song, transitions, transitions / sum(transitions) OVER leaving AS share
FROM (SELECT *, count(*) AS transitions FROM neighbours GROUP BY ALL)
WINDOW leaving AS (PARTITION BY artist, song)
QUALIFY position <= 3
