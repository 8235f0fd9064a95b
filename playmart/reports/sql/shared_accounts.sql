-- The users who start songs while another of their sessions is playing.
-- uses: distinct_plays
WITH starts AS (
    SELECT userid, sessionid, ts, ceil(max(seconds) * 1000)::BIGINT AS length_ms,
           lead(ts) OVER (PARTITION BY userid, sessionid ORDER BY ts) AS next_ts
    FROM distinct_plays
    GROUP BY userid, sessionid, ts
), spans AS (
    SELECT userid, ts AS since, if(next_ts IS NULL, ts + 1, least(ts + length_ms, next_ts)) AS until
    FROM starts
), met AS (
    SELECT starts.userid, count(*) AS sessions
    FROM starts JOIN spans ON spans.userid = starts.userid AND since <= ts AND ts < until
    GROUP BY starts.userid, sessionid, ts
)
SELECT userid, count(*) AS song_starts, count(*) FILTER (sessions > 1) AS overlapping_starts,
       max(sessions) AS peak_sessions
FROM met
GROUP BY userid
HAVING overlapping_starts > 0
