-- The records that the delivered catalogue adds to the staging table.
-- uses: accepted_records
SELECT file_path, line_no,
       record['num_songs']::INT AS num_songs,
       record['artist_id'] AS artist_id,
       record['artist_latitude'] AS artist_latitude,
       record['artist_longitude'] AS artist_longitude,
       record['artist_location'] AS artist_location,
       record['artist_name'] AS artist_name,
       record['song_id'] AS song_id,
       record['title'] AS title,
       record['duration']::DECIMAL(9, 0) AS duration,
       record['year']::INT AS year
FROM accepted_records
WHERE source = 'song'
