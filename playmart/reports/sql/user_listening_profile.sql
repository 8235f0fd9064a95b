-- Each user's volume, variety, favourite artist and longest streak.
-- uses: songplays
WITH days AS (
    SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS streak
    FROM (SELECT DISTINCT user_id, start_time::DATE AS day FROM songplays)
), streaks AS (
    SELECT user_id, max(size) AS longest_streak
    FROM (SELECT user_id, streak, count(*) AS size FROM days GROUP BY ALL)
    GROUP BY ALL
), favourites AS (
    SELECT user_id, first(artist_id ORDER BY size DESC, artist_id) AS top_artist_id
    FROM (SELECT user_id, artist_id, count(*) AS size FROM songplays GROUP BY ALL)
    GROUP BY ALL
)
SELECT user_id, count(*) AS plays, count(DISTINCT session_id) AS sessions,
       count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
       min(start_time) AS first_play, max(start_time) AS last_play,
       count(DISTINCT start_time::DATE) AS active_days, longest_streak,
       avg((level = 'paid')::INT) AS paid_share, top_artist_id
FROM songplays JOIN streaks USING (user_id) JOIN favourites USING (user_id)
GROUP BY ALL
