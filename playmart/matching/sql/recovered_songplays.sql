-- The further facts of the plays that match by normal form or despite a typo.
-- uses: songplays, song_match_normalized, song_match_fuzzy
WITH matched_records AS (
    SELECT artist, song, 0 AS looseness, song_id, artist_id
    FROM song_match_normalized JOIN staging_songs USING (song_id)
    WHERE artist_name IS NOT NULL AND title IS NOT NULL AND list_bool_and([
        len(list_distinct([trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n]+', ' ', 'g'), ' ')
                           FOR name IN pair])) = 1
        FOR pair IN [[artist, artist_name], [song, title]]])
    UNION ALL
    SELECT artist, song, 1, song_id, artist_id
    FROM song_match_fuzzy JOIN staging_songs USING (song_id, title)
    WHERE artist = artist_name
), aliases AS (
    SELECT artist AS artist_name, song AS title, song_id, artist_id
    FROM matched_records
    QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY looseness, artist_id) = 1
)
SELECT * FROM (WITH staging_songs AS (FROM aliases) SELECT * FROM ({{songplays}}))
EXCEPT
SELECT * FROM songplays
