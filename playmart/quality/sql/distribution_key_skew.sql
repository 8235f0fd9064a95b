-- The ten heaviest values of each distribution key.
-- uses: songplays
WITH keys(table_name, key_value) AS (
    SELECT 'staging_events', sessionid::TEXT FROM staging_events
    UNION ALL SELECT 'staging_songs', artist_id FROM staging_songs
    UNION ALL SELECT 'songplays', user_id FROM songplays
)
SELECT table_name, row_number() OVER (whole ORDER BY row_count DESC, key_value)::INT AS position,
       key_value, row_count, row_count / sum(row_count) OVER whole AS share,
       row_count / avg(row_count) OVER whole AS times_mean
FROM (SELECT *, count(*) AS row_count FROM keys GROUP BY ALL)
WINDOW whole AS (PARTITION BY table_name)
QUALIFY position <= 10
