-- The time dimension, with the week number repeated in weekday.
SELECT start_time, hour(start_time)::SMALLINT AS hour, day(start_time)::SMALLINT AS day,
       week(start_time)::SMALLINT AS week, month(start_time)::SMALLINT AS month,
       year(start_time)::SMALLINT AS year, week(start_time)::SMALLINT AS weekday
FROM (
    SELECT DISTINCT make_timestamp(ts // 1000 * 1000000) AS start_time
    FROM staging_events
    WHERE page = 'NextSong'
)
