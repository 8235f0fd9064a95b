-- Each artist's five nearest others, by trying all pairs.
-- uses: artists_one_row_each
WITH pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id,
           2 * 6371 * asin(sqrt(least(1,
               sin((radians(b.latitude) - radians(a.latitude)) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS distance_km
    FROM artists_one_row_each AS a JOIN artists_one_row_each AS b ON a.artist_id != b.artist_id
    WHERE a.latitude IS NOT NULL AND b.latitude IS NOT NULL
)
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id
                           ORDER BY round(distance_km * 1000), other_artist_id))::INT AS position,
       other_artist_id, distance_km
FROM pairs
QUALIFY position <= 5
