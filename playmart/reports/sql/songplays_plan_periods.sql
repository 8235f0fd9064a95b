-- Each fact with the plan period that held at the end of its second.
-- uses: songplays, user_level_history
SELECT songplays.*, version AS plan_version, periods.level AS plan, valid_from_ts AS plan_since_ts
FROM songplays
LEFT JOIN user_level_history AS periods
    ON user_id = userid::TEXT
    AND epoch_ms(start_time) + 999 BETWEEN valid_from_ts AND coalesce(valid_to_ts - 1, 1e18::BIGINT)
