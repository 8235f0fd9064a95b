-- The time dimension with the day of the week, from 0 for Sunday.
-- uses: start_times
SELECT * REPLACE (dayofweek(start_time)::SMALLINT AS weekday) FROM start_times
