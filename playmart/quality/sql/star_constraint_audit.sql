-- The number of candidates that break each rule of the star.
-- uses: songplay_candidates, user_candidates, song_candidates, artist_candidates, start_times
WITH audits(table_name, checked_rows, findings) AS (
    SELECT 'songplays', count(*), [
        ('start_time', 'not_null', count(*) - count(start_time)),
        ('user_id', 'not_null', count(*) - count(user_id)),
        ('level', 'not_null', count(*) - count(level)),
        ('song_id', 'not_null', count(*) - count(song_id)),
        ('artist_id', 'not_null', count(*) - count(artist_id)),
        ('session_id', 'not_null', count(*) - count(session_id)),
        ('user_id', 'max_bytes', count(*) FILTER (strlen(user_id) > 100)),
        ('level', 'max_bytes', count(*) FILTER (strlen(level) > 100)),
        ('song_id', 'max_bytes', count(*) FILTER (strlen(song_id) > 100)),
        ('artist_id', 'max_bytes', count(*) FILTER (strlen(artist_id) > 100)),
        ('session_id', 'max_bytes', count(*) FILTER (strlen(session_id) > 100)),
        ('location', 'max_bytes', count(*) FILTER (strlen(location) > 100)),
        ('user_agent', 'max_bytes', count(*) FILTER (strlen(user_agent) > 500))
    ] FROM songplay_candidates
    UNION ALL
    SELECT 'users', count(*), [
        ('user_id', 'not_null', count(*) - count(user_id)),
        ('user_id', 'max_bytes', count(*) FILTER (strlen(user_id) > 100)),
        ('first_name', 'max_bytes', count(*) FILTER (strlen(first_name) > 100)),
        ('last_name', 'max_bytes', count(*) FILTER (strlen(last_name) > 100)),
        ('gender', 'max_bytes', count(*) FILTER (strlen(gender) > 30)),
        ('level', 'max_bytes', count(*) FILTER (strlen(level) > 100))
    ] FROM user_candidates
    UNION ALL
    SELECT 'songs', count(*), [
        ('song_id', 'not_null', count(*) - count(song_id)),
        ('title', 'not_null', count(*) - count(title)),
        ('artist_id', 'not_null', count(*) - count(artist_id)),
        ('year', 'not_null', count(*) - count(year)),
        ('duration', 'not_null', count(*) - count(duration)),
        ('song_id', 'max_bytes', count(*) FILTER (strlen(song_id) > 100)),
        ('title', 'max_bytes', count(*) FILTER (strlen(title) > 500)),
        ('artist_id', 'max_bytes', count(*) FILTER (strlen(artist_id) > 100))
    ] FROM song_candidates
    UNION ALL
    SELECT 'artists', count(*), [
        ('artist_id', 'not_null', count(*) - count(artist_id)),
        ('artist_id', 'max_bytes', count(*) FILTER (strlen(artist_id) > 100)),
        ('name', 'max_bytes', count(*) FILTER (strlen(name) > 500)),
        ('location', 'max_bytes', count(*) FILTER (strlen(location) > 500)),
        ('latitude', 'number', count(coordinates[1]) - count(latitude)),
        ('longitude', 'number', count(coordinates[2]) - count(longitude))
    ] FROM artist_candidates
    UNION ALL
    SELECT 'time', count(*), [
        ('start_time', 'not_null', count(*) - count(start_time))
    ] FROM start_times
)
SELECT table_name, finding[1] AS column_name, finding[2] AS rule, checked_rows, finding[3] AS violations
FROM (SELECT *, unnest(findings) AS finding FROM audits)
