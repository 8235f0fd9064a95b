-- Each day's rows against the median of the same weekday in the four weeks before, or else after.
WITH days AS (
    SELECT make_timestamp(ts * 1000)::DATE AS day, count(*) AS size FROM staging_events GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_date FROM days
)
SELECT event_date,
       coalesce(max(size) FILTER (day = event_date), 0) AS event_rows,
       coalesce(median(size) FILTER (day < event_date),
                median(size) FILTER (day > event_date)) AS usual_rows,
       CASE WHEN event_rows = 0 THEN 'missing'
            WHEN event_rows * 1.5 < usual_rows THEN 'low'
            WHEN event_rows > usual_rows * 1.5 THEN 'high' END AS alert
FROM calendar LEFT JOIN days ON abs(event_date - day) IN (0, 7, 14, 21, 28)
GROUP BY event_date
