-- The current users after the delivery, with what happened to each.
-- uses: current_users, loaded_events
WITH incoming AS (WITH staging_events AS (FROM loaded_events) FROM ({{current_users}})),
actions AS (
    SELECT user_id,
           CASE WHEN incoming.state_ts IS NULL THEN 'untouched'
                WHEN current_users.state_ts IS NULL THEN 'inserted'
                WHEN incoming.state_ts > current_users.state_ts THEN 'updated'
                ELSE 'stale' END AS action
    FROM current_users FULL JOIN incoming USING (user_id)
)
FROM current_users JOIN actions USING (user_id) WHERE action IN ('untouched', 'stale')
UNION ALL
FROM incoming JOIN actions USING (user_id) WHERE action IN ('inserted', 'updated')
