-- Distinct listeners of the last 1, 7 and 28 days, and first-time listeners.
-- uses: distinct_plays
WITH days AS (
    SELECT DISTINCT userid, played_at::DATE AS day, min(day) OVER (PARTITION BY userid) AS first_day
    FROM distinct_plays
)
SELECT play_date, count(DISTINCT userid) FILTER (day = play_date) AS listeners_1d,
       count(DISTINCT userid) FILTER (day > play_date - 7) AS listeners_7d,
       count(DISTINCT userid) AS listeners_28d,
       count(DISTINCT userid) FILTER (first_day = play_date) AS new_listeners,
       listeners_1d / listeners_28d AS stickiness
FROM (SELECT DISTINCT day AS play_date FROM days)
JOIN days ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
