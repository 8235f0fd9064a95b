-- Plays, songs and hours of music started per month and plan. A play's songs share its weight.
-- uses: songplays, songs
WITH weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY user_id, session_id, start_time, level) AS weight
    FROM (SELECT DISTINCT user_id, session_id, start_time, level, song_id FROM songplays)
)
SELECT year(start_time)::SMALLINT AS year, month(start_time)::SMALLINT AS month, level,
       count(DISTINCT (user_id, session_id, start_time)) AS plays, count(DISTINCT song_id) AS songs,
       coalesce(sum(weight * seconds), 0)::DOUBLE / 3600 AS hours_started
FROM weighted
LEFT JOIN (SELECT song_id, max(duration) AS seconds FROM songs GROUP BY song_id) USING (song_id)
GROUP BY ALL
