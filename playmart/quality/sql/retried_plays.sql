-- Per day, the plays that their session repeats within a second, and those that give two facts.
-- uses: distinct_plays
WITH fact_plays AS (
    SELECT DISTINCT userid, sessionid, ts, artist, song, true AS is_fact
    FROM staging_events JOIN staging_songs ON artist = artist_name AND song = title
    WHERE page = 'NextSong' AND level IS NOT NULL AND coalesce(strlen(useragent), 0) <= 500
      AND greatest(strlen(level), strlen(song_id), strlen(artist_id), strlen(location)) <= 100
)
SELECT played_at::DATE AS play_date, count(*) AS plays,
       count(*) FILTER (next_ts <= ts + 1000) AS retried,
       count(*) FILTER (next_ts <= ts + 1000 AND next_ts // 1000 > ts // 1000
                        AND is_fact AND next_is_fact) AS counted_twice
FROM (
    SELECT *, lead(ts) OVER same_song AS next_ts, lead(is_fact) OVER same_song AS next_is_fact
    FROM distinct_plays LEFT JOIN fact_plays USING (userid, sessionid, ts, artist, song)
    WINDOW same_song AS (PARTITION BY userid, sessionid, artist, song ORDER BY ts)
)
GROUP BY ALL
