-- How far the mix of values in the delivered log is from that of the staged events.
-- uses: loaded_events
WITH cells AS (
    SELECT unnest(['auth', 'gender', 'level', 'method', 'page', 'status']) AS column_name,
           unnest([auth, gender, level, method, page, status::TEXT]) AS value, file_path
    FROM (FROM staging_events UNION ALL BY NAME FROM loaded_events)
), counts AS (
    SELECT column_name, value, count(*) - count(file_path) AS staged, count(file_path) AS delivered
    FROM cells
    GROUP BY ALL
), shares AS (
    SELECT *, staged / nullif(sum(staged) OVER same_column, 0) AS staged_share,
           delivered / nullif(sum(delivered) OVER same_column, 0) AS delivered_share
    FROM counts
    WINDOW same_column AS (PARTITION BY column_name)
)
SELECT column_name, value, staged AS staged_rows, delivered AS delivered_rows, staged = 0 AS is_new,
       delivered_share - staged_share AS shift,
       sum(abs(delivered_share - staged_share)) OVER (PARTITION BY column_name) / 2 AS column_distance
FROM shares
