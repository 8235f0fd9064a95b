-- What a faultless layout reports for each user, whichever shard holds them.
-- uses: songplays
SELECT user_id, 1 AS shards_holding, true AS in_order, count(*) AS facts,
       count(DISTINCT session_id) AS sessions
FROM songplays
GROUP BY user_id
