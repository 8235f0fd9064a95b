-- How many of each week's new listeners play in each later week.
-- uses: distinct_plays
WITH cohorts AS (
    SELECT userid, date_trunc('week', min(played_at))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM distinct_plays
    GROUP BY userid
)
SELECT cohort_week, ((played_at::DATE - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT userid) AS active_users, active_users / cohort_size AS retention
FROM distinct_plays JOIN cohorts USING (userid)
GROUP BY cohort_week, weeks_since, cohort_size
