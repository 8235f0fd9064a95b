-- The periods in which each user stayed on one plan.
WITH changes AS (
    SELECT userid, ts, max(level) AS plan
    FROM staging_events
    WHERE userid IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, ts
    QUALIFY plan IS DISTINCT FROM lag(plan) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT userid, row_number() OVER history::INT AS version, plan AS level, ts AS valid_from_ts,
       lead(ts) OVER history AS valid_to_ts, valid_to_ts IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY userid ORDER BY ts)
