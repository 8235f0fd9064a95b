-- Each week's new, retained, returned and lost listeners.
-- uses: distinct_plays
WITH active AS (
    SELECT DISTINCT userid, date_trunc('week', played_at)::DATE AS week_start,
           min(week_start) OVER (PARTITION BY userid) AS first_week
    FROM distinct_plays
), week_before AS (
    SELECT userid, week_start + 7 AS week_start, true AS was_active FROM active
)
SELECT week_start, count(first_week) AS listeners,
       count(*) FILTER (first_week = week_start) AS new_listeners,
       count(first_week) FILTER (was_active) AS retained,
       count(*) FILTER (first_week < week_start AND was_active IS NULL) AS returned,
       count(*) FILTER (first_week IS NULL) AS lost
FROM active FULL JOIN week_before USING (userid, week_start)
GROUP BY week_start
HAVING listeners > 0
