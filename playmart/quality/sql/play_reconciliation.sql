-- Day by day, how logged events become stored facts.
-- uses: songplay_candidates
WITH paired AS (
    SELECT make_timestamp(ts // 1000 * 1000000)::DATE AS event_date,
           count(DISTINCT staging_events_id) AS event_rows,
           count(DISTINCT staging_events_id) FILTER (page = 'NextSong') AS play_rows,
           count(*) FILTER (page = 'NextSong' AND song_id IS NULL) AS unmatched_rows,
           count(song_id) FILTER (page = 'NextSong') AS joined_rows
    FROM staging_events LEFT JOIN staging_songs ON artist = artist_name AND song = title
    GROUP BY ALL
)
SELECT event_date, event_rows, play_rows, unmatched_rows, joined_rows,
       joined_rows - count(accepted) AS repeats_removed,
       count(*) FILTER (NOT accepted) AS rejected_facts, count(*) FILTER (accepted) AS stored_facts
FROM paired LEFT JOIN songplay_candidates ON event_date = start_time::DATE
GROUP BY event_date, event_rows, play_rows, unmatched_rows, joined_rows
