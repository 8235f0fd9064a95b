-- The rows offered to the fact table, and whether it takes each.
SELECT *, user_id IS NOT NULL AND level IS NOT NULL AND coalesce(strlen(user_agent), 0) <= 500
          AND greatest(strlen(level), strlen(song_id), strlen(artist_id), strlen(location)) <= 100
          AS accepted
FROM (
    SELECT DISTINCT make_timestamp(ts // 1000 * 1000000) AS start_time, userid::TEXT AS user_id, level,
           song_id, artist_id, sessionid::TEXT AS session_id, location, useragent AS user_agent
    FROM staging_events JOIN staging_songs ON artist = artist_name AND song = title
    WHERE page = 'NextSong'
)
