-- The tables' rows before and after the log files with a faulty line are taken out.
-- uses: loaded_events, log_file_ledger
WITH logged AS (
    SELECT *, coalesce(file_path IN (SELECT file_path FROM log_file_ledger WHERE bad_lines > 0),
                       false) AS withdrawn
    FROM (FROM staging_events UNION ALL BY NAME FROM loaded_events)
), yielded AS (
    (WITH staging_events AS (FROM logged WHERE withdrawn)
     SELECT *, true AS withdrawn FROM ({{rows_from_events}}))
    UNION ALL
    (WITH staging_events AS (FROM logged WHERE NOT withdrawn)
     SELECT *, false FROM ({{rows_from_events}}))
), stored AS (
    SELECT table_name, bool_or(withdrawn) AS touched, bool_or(NOT withdrawn) AS stays
    FROM yielded
    GROUP BY table_name, content
    UNION ALL
    SELECT unnest(['songplays', 'users', 'time']), NULL, NULL
)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(*) FILTER (stays AND touched) AS still_supported
FROM stored
GROUP BY ALL
UNION ALL
SELECT 'staging_events', count(*), count(*) FILTER (NOT withdrawn), NULL FROM logged
