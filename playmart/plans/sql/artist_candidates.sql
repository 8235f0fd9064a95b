-- The rows offered to the artists dimension, in whole degrees, and whether it takes each.
WITH described AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           [artist_latitude, artist_longitude] AS coordinates
    FROM staging_songs
), rounded AS (
    SELECT *, [
        if(regexp_full_match(c, ' *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *'),
           TRY_CAST(c AS DECIMAL(9, 0)), NULL) FOR c IN coordinates
    ] AS degrees
    FROM described
)
SELECT artist_id, name, location, degrees[1] AS latitude, degrees[2] AS longitude, coordinates,
       list_count(degrees) = list_count(coordinates) AND strlen(artist_id) <= 100
       AND greatest(0, strlen(name), strlen(location)) <= 500 AS accepted
FROM rounded
