-- Each user's newest name and plan.
SELECT userid::TEXT AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
       ts AS state_ts
FROM staging_events
WHERE page = 'NextSong' AND userid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY userid
    ORDER BY ts DESC, level DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST,
             gender DESC NULLS LAST)
