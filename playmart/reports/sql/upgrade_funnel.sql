-- How many free listeners of each week reach each step of the upgrade.
WITH journeys AS (
    SELECT userid, min(ts) FILTER (page = 'NextSong' AND level = 'free') AS entered,
           list(ts) FILTER (page = 'Upgrade') AS offers,
           list(ts) FILTER (page = 'ConfirmUpgrade') AS confirmations,
           max(ts) FILTER (page = 'NextSong' AND level = 'paid') AS last_paid
    FROM staging_events
    WHERE userid IS NOT NULL
    GROUP BY userid
    HAVING entered IS NOT NULL
), offered AS (
    SELECT *, list_min([ts FOR ts IN offers IF ts >= entered]) AS offer FROM journeys
), answered AS (
    SELECT *, list_min([ts FOR ts IN confirmations IF ts >= offer]) AS confirmation FROM offered
)
SELECT date_trunc('week', make_timestamp(entered * 1000))::DATE AS entry_week,
       count(*) AS free_listeners, count(offer) AS saw_offer, count(confirmation) AS confirmed,
       count(*) FILTER (last_paid >= confirmation) AS played_paid,
       avg((confirmation - entered) / 3600000) AS mean_hours_to_confirm
FROM answered
GROUP BY ALL
