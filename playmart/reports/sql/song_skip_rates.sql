-- How often the next play begins before half of a song is over.
-- uses: distinct_plays
SELECT play.artist, play.song, count(*) AS plays, count(later.ts + play.seconds) AS judged,
       count(*) FILTER (later.ts - play.ts < play.seconds * 500) AS skips,
       skips / nullif(judged, 0) AS skip_rate
FROM distinct_plays AS play
ASOF LEFT JOIN distinct_plays AS later
    ON later.userid = play.userid AND later.sessionid = play.sessionid AND play.ts < later.ts
GROUP BY play.artist, play.song
