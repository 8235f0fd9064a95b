-- All session spans of each week, in ascending order.
SELECT date_trunc('week', make_timestamp(first_ts * 1000))::DATE AS week_start,
       list(span ORDER BY span) AS spans
FROM (SELECT min(ts) AS first_ts, max(ts) - min(ts) AS span
      FROM staging_events WHERE userid IS NOT NULL GROUP BY userid, sessionid)
GROUP BY ALL
