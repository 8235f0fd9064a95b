-- Each artist's name, place and coordinates with the votes of most songs.
WITH names AS (
    SELECT artist_id, first(artist_name ORDER BY votes DESC, artist_name) AS name
    FROM (SELECT artist_id, artist_name, count(DISTINCT song_id) AS votes
          FROM staging_songs WHERE artist_name != '' GROUP BY ALL)
    GROUP BY ALL
), places AS (
    SELECT artist_id, first(artist_location ORDER BY votes DESC, artist_location) AS location
    FROM (SELECT artist_id, artist_location, count(DISTINCT song_id) AS votes
          FROM staging_songs WHERE artist_location != '' GROUP BY ALL)
    GROUP BY ALL
), coordinates AS (
    SELECT DISTINCT ON (artist_id) artist_id, latitude, longitude
    FROM (SELECT artist_id, TRY_CAST(artist_latitude AS DOUBLE) AS latitude,
                 TRY_CAST(artist_longitude AS DOUBLE) AS longitude, count(DISTINCT song_id) AS votes
          FROM staging_songs
          WHERE regexp_full_match(artist_latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(latitude) <= 90
            AND regexp_full_match(artist_longitude, '-?[0-9]+(\.[0-9]+)?') AND abs(longitude) <= 180
          GROUP BY ALL)
    ORDER BY votes DESC, latitude, longitude
)
SELECT artist_id, name, location, latitude, longitude, count(DISTINCT song_id) AS song_count
FROM staging_songs
LEFT JOIN names USING (artist_id)
LEFT JOIN places USING (artist_id)
LEFT JOIN coordinates USING (artist_id)
GROUP BY ALL
