-- What all seven tables hold after a full refresh from the delivered lines.
-- uses: delivered_lines, loaded_events, loaded_songs
SELECT 'staging_events' AS table_name, count(*) AS stored_rows,
       (SELECT count(*) FROM delivered_lines WHERE source = 'log') - count(*) AS rejected_rows,
       count(DISTINCT sessionid) AS distinct_keys,
       (SELECT coalesce(sum(18 - list_count(map_values(record))), 0)::BIGINT
        FROM accepted_records WHERE source = 'log') AS null_cells
FROM loaded_events
UNION ALL
SELECT 'staging_songs', count(*),
       (SELECT count(*) FROM delivered_lines WHERE source = 'song') - count(*),
       count(DISTINCT artist_id),
       (SELECT coalesce(sum(10 - list_count(map_values(record))), 0)::BIGINT
        FROM accepted_records WHERE source = 'song')
FROM loaded_songs
UNION ALL (
    WITH staging_events AS (FROM loaded_events), staging_songs AS (FROM loaded_songs)
    FROM ({{star_contents}})
)
