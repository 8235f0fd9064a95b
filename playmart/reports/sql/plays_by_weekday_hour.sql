-- Plays of each plan by day of the week and hour.
-- uses: songplays
SELECT level, dayofweek(start_time)::INT AS day_of_week, hour(start_time)::INT AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners,
       plays / sum(plays) OVER (PARTITION BY level) AS share
FROM songplays
GROUP BY level, day_of_week, hour
