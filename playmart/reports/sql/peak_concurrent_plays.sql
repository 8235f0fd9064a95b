-- Each day's greatest number of plays running when one starts.
-- uses: distinct_plays
WITH timed AS (
    FROM distinct_plays WHERE seconds IS NOT NULL
), spans AS (
    SELECT play.ts AS since, least(play.ts + ceil(play.seconds * 1000)::BIGINT, later.ts) AS until
    FROM timed AS play
    ASOF LEFT JOIN timed AS later
        ON later.userid = play.userid AND later.sessionid = play.sessionid AND play.ts < later.ts
), instants AS (
    SELECT ts, count(*) AS running
    FROM (SELECT DISTINCT ts FROM timed) JOIN spans ON since <= ts AND ts < until
    GROUP BY ts
)
SELECT make_timestamp(ts * 1000)::DATE AS play_date, max(running) AS peak_plays,
       first(ts ORDER BY running DESC, ts) AS peak_ts
FROM instants
GROUP BY ALL
