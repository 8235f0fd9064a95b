-- The groups of artist ids that shared names link.
WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, artist_name FROM staging_songs WHERE artist_name != ''
), reachable(artist_id, other_id) AS (
    SELECT DISTINCT artist_id, artist_id FROM staging_songs
    UNION
    SELECT reachable.artist_id, there.artist_id
    FROM reachable
    JOIN named AS here ON here.artist_id = other_id
    JOIN named AS there USING (artist_name)
), members AS (
    SELECT artist_id, min(other_id) AS group_id FROM reachable GROUP BY ALL
)
FROM members JOIN (
    SELECT group_id, count(DISTINCT artist_id) AS group_size, count(DISTINCT artist_name) AS group_names
    FROM members LEFT JOIN named USING (artist_id)
    GROUP BY ALL
) USING (group_id)
