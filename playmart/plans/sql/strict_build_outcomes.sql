-- How each all-or-nothing build ends, when a failure stops the rest and when it does not.
-- uses: star_contents
WITH tried AS (
    SELECT *, rejected_rows < sum(rejected_rows) OVER (
        ORDER BY list_position(['songplays', 'users', 'songs', 'artists', 'time'], table_name)
    ) AS after_failure
    FROM star_contents
)
SELECT on_error, table_name,
       CASE WHEN on_error = 'stop' AND after_failure THEN 'skipped'
            WHEN rejected_rows > 0 THEN 'failed' ELSE 'committed' END AS status,
       if(status = 'skipped', NULL, rejected_rows) AS bad_rows,
       if(status = 'committed', stored_rows, 0) AS stored_rows
FROM (SELECT unnest(['stop', 'continue']) AS on_error, * FROM tried)
