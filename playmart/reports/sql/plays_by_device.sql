-- Plays, listeners and sessions per plan, player, system and device.
-- uses: songplays
WITH agents AS (
    SELECT *, replace(user_agent, '"', '') AS agent,
           if(contains(agent, '('), agent[strpos(agent, '(') + 1:], NULL) AS rest,
           string_split(if(contains(rest, ')'), split_part(rest, ')', 1), NULL), ';') AS details
    FROM songplays
), totals AS (
    SELECT level,
           nullif(trim(if(contains(agent, '/'), split_part(agent, '/', 1), NULL), ' '), '') AS player,
           nullif(trim(details[1], ' '), '') AS system, nullif(trim(details[2], ' '), '') AS device,
           count(*) AS plays, count(DISTINCT user_id) AS listeners,
           count(DISTINCT (user_id, session_id)) AS sessions
    FROM agents
    GROUP BY ALL
)
SELECT *, plays / sum(plays) OVER (PARTITION BY level) AS share FROM totals
