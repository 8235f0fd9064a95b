-- The facts that the delivered catalogue recovers, without their ids.
-- uses: songplays, loaded_songs
WITH waiting AS (
    FROM staging_events ANTI JOIN staging_songs ON artist = artist_name AND song = title
), recovered AS (
    WITH staging_events AS (FROM waiting), staging_songs AS (FROM loaded_songs)
    FROM ({{songplays}})
)
FROM recovered EXCEPT FROM songplays
