-- Span, events, plays, artists and first and last page of each session.
SELECT userid, sessionid, min(ts) AS first_ts, max(ts) AS last_ts, max(ts) - min(ts) AS span_ms,
       count(*) AS event_count, count(*) FILTER (page = 'NextSong') AS play_count,
       count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
       first(page ORDER BY ts, page) FILTER (page IS NOT NULL) AS entry_page,
       last(page ORDER BY ts, page) FILTER (page IS NOT NULL) AS exit_page
FROM (SELECT DISTINCT * EXCLUDE (staging_events_id) FROM staging_events WHERE userid IS NOT NULL)
GROUP BY ALL
