-- Plays, listeners and songs by month, plan and gender, with every subtotal.
-- uses: songplays, users
SELECT grouping(month_start, level, gender)::INT AS rolled_up, month_start, level, gender,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM (SELECT *, date_trunc('month', start_time)::DATE AS month_start FROM songplays)
LEFT JOIN (SELECT user_id, min(gender) AS gender FROM users GROUP BY ALL) USING (user_id)
GROUP BY CUBE (month_start, level, gender)
HAVING count(*) > 0
