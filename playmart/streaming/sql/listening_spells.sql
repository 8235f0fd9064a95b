-- Each user's runs of plays without a gap of more than 30 minutes.
-- uses: distinct_plays
WITH gaps AS (
    SELECT userid, ts, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS gap FROM distinct_plays
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS spell FROM gaps
)
SELECT userid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS plays
FROM numbered
GROUP BY userid, spell
