-- Each artist's share of a month's fees, pro rata and user-centric. A play's songs share its weight.
-- uses: songplays
WITH weighted AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, user_id, artist_id,
           1 / count(*) OVER (PARTITION BY user_id, session_id, start_time) AS weight
    FROM (SELECT DISTINCT * EXCLUDE (location, user_agent) FROM songplays WHERE level = 'paid')
), paid AS (
    SELECT *, sum(weight) OVER (PARTITION BY month_start, user_id) AS own_plays,
           sum(weight) OVER (PARTITION BY month_start) AS all_plays,
           count(DISTINCT user_id) OVER (PARTITION BY month_start) AS all_fees
    FROM weighted
)
SELECT month_start, artist_id, sum(weight) AS paid_plays,
       count(DISTINCT user_id) AS paying_listeners, sum(weight / all_plays) AS pro_rata_share,
       sum(weight / own_plays / all_fees) AS user_centric_share
FROM paid
GROUP BY ALL
