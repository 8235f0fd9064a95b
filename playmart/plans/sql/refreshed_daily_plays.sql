-- The daily summary of staged and delivered plays together.
-- uses: loaded_events
WITH logged AS (
    SELECT userid, sessionid, ts, artist, song, page, false AS delivered FROM staging_events
    UNION ALL
    SELECT userid, sessionid, ts, artist, song, page, true FROM loaded_events
)
SELECT make_timestamp(ts * 1000)::DATE AS play_date,
       count(DISTINCT (userid, sessionid, ts, artist, song)) AS plays,
       count(DISTINCT userid) AS listeners, count(DISTINCT (userid, sessionid)) AS sessions,
       bool_or(delivered) AS refreshed
FROM logged
WHERE page = 'NextSong' AND userid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY ALL
