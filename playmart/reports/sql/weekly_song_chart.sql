-- The top twenty of each week's full ranking, with the position a week earlier.
-- uses: songplays, songs
WITH ranking AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays,
           count(DISTINCT user_id) AS listeners,
           row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, listeners DESC, song_id)
               AS position
    FROM songplays
    GROUP BY week_start, song_id
)
SELECT now.week_start, now.position::INT AS position, now.song_id,
       (SELECT min(title) FROM songs WHERE songs.song_id = now.song_id) AS title,
       now.plays, now.listeners, earlier.position AS previous_position
FROM ranking AS now
LEFT JOIN ranking AS earlier ON earlier.song_id = now.song_id AND earlier.week_start = now.week_start - 7
WHERE now.position <= 20
