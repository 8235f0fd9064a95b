-- What a rebuild from staged and delivered data holds, and how much of that is new.
-- uses: star_contents, loaded_events, loaded_songs
WITH all_events AS (FROM staging_events UNION ALL BY NAME FROM loaded_events),
all_songs AS (FROM staging_songs UNION ALL BY NAME FROM loaded_songs),
rebuilt AS (
    WITH staging_events AS (FROM all_events), staging_songs AS (FROM all_songs)
    FROM ({{star_contents}})
)
SELECT table_name, rebuilt.stored_rows - star_contents.stored_rows AS inserted_rows,
       rebuilt.stored_rows
FROM rebuilt JOIN star_contents USING (table_name)
