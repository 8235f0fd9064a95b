-- The rows offered to the users dimension, and whether it takes each.
SELECT DISTINCT userid::TEXT AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
       greatest(0, strlen(firstname), strlen(lastname), strlen(level)) <= 100
       AND coalesce(strlen(gender), 0) <= 30 AS accepted
FROM staging_events
WHERE page = 'NextSong' AND userid IS NOT NULL
