-- Of equal events, the one with the least id, and their number.
SELECT min(staging_events_id) AS staging_events_id,
       artist, auth, firstname, gender, iteminsession, lastname, length, level, location, method,
       page, registration, sessionid, song, status, ts, useragent, userid, count(*) AS copies
FROM staging_events
GROUP BY ALL
