-- Distinct events, plays and errors per hour.
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, count(*) AS event_count,
       count(*) FILTER (page = 'NextSong') AS play_count,
       count(*) FILTER (page = 'NextSong' AND level = 'paid') AS paid_play_count,
       count(*) FILTER (userid IS NULL) AS anonymous_count,
       count(*) FILTER (status >= 400) AS error_count
FROM (SELECT DISTINCT * EXCLUDE (staging_events_id) FROM staging_events)
GROUP BY ALL
