-- The facts after the delivery has been merged in, without their ids.
-- uses: songplays, loaded_events, loaded_songs
WITH catalogue AS (FROM staging_songs UNION ALL BY NAME FROM loaded_songs),
incoming AS (
    WITH staging_events AS (FROM loaded_events), staging_songs AS (FROM catalogue)
    FROM ({{songplays}})
)
SELECT *, 'existing' AS origin FROM songplays
UNION ALL
SELECT *, 'inserted' FROM (FROM incoming EXCEPT FROM songplays)
