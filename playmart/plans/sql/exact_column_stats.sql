-- The statistics of both staging tables, with the true number of distinct values.
WITH cells AS (
    SELECT 'staging_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM staging_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_songs', *
    FROM (SELECT COLUMNS(*)::TEXT FROM staging_songs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, column_name IN ('staging_events_id', 'sessionid', 'status', 'ts', 'userid',
                              'num_songs', 'duration', 'year') AS is_numeric
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       min(if(is_numeric, value::BIGINT, NULL)) AS min_value,
       max(if(is_numeric, value::BIGINT, NULL)) AS max_value,
       max(if(is_numeric, NULL, strlen(value))) AS max_bytes,
       count(DISTINCT value) AS distinct_values
FROM typed
GROUP BY ALL
