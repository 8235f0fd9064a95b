-- The distinct plays of signed-in users, with their time and usable length in seconds.
SELECT userid, sessionid, ts, artist, song, make_timestamp(ts * 1000) AS played_at,
       nullif(max(TRY_CAST(length AS DECIMAL(30, 12)))
              FILTER (regexp_full_match(length, '[0-9]+(\.[0-9]+)?')), 0) AS seconds
FROM staging_events
WHERE page = 'NextSong' AND userid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY ALL
