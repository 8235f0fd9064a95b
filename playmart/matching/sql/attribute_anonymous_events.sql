-- Each event without a user, with the user of its session's nearest event that has one.
SELECT own.staging_events_id, own.sessionid, own.ts, own.page,
       count(DISTINCT known.userid) AS session_users,
       first(known.userid ORDER BY abs(known.ts - own.ts), known.ts, known.userid) AS likely_userid,
       first(known.ts - own.ts ORDER BY abs(known.ts - own.ts), known.ts) AS gap_ms
FROM staging_events AS own
LEFT JOIN (FROM staging_events WHERE userid IS NOT NULL) AS known USING (sessionid)
WHERE own.userid IS NULL
GROUP BY ALL
