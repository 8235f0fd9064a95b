-- By the day on which sessions begin, the positions that their numbering skips.
-- uses: attribute_anonymous_events
WITH sessions AS (
    SELECT make_timestamp(min(ts) * 1000)::DATE AS start_date,
           coalesce(max(place)::BIGINT + 1 - count(DISTINCT place), 0) AS skipped,
           count(*) - count(place) AS unnumbered
    FROM (
        SELECT *, TRY_CAST(regexp_extract(iteminsession, '^([0-9]+|-0+)$') AS INT) AS place
        FROM staging_events
        LEFT JOIN attribute_anonymous_events USING (staging_events_id, sessionid, ts)
    )
    GROUP BY sessionid, coalesce(userid, likely_userid)
)
SELECT start_date, count(*) AS sessions, count(*) FILTER (skipped > 0) AS sessions_with_gaps,
       sum(skipped)::BIGINT AS skipped_positions, sum(unnumbered)::BIGINT AS unnumbered_rows
FROM sessions
GROUP BY ALL
