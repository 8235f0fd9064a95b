-- Size, repeated lines, time range and late events of each log file.
-- uses: loaded_events
SELECT file_path, count(*) AS line_count, sum(strlen(raw_line) + 1)::BIGINT AS byte_count,
       count(*) FILTER (sending > 1) AS repeated_lines, count(ts) AS event_count,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (delivered_at > make_timestamp(ts * 1000) + INTERVAL 48 HOUR) AS late_events
FROM (
    SELECT *, row_number() OVER (PARTITION BY raw_line ORDER BY delivered_at, file_path, line_no)
              AS sending
    FROM log_lines
)
LEFT JOIN loaded_events USING (file_path, line_no)
GROUP BY ALL
