-- The closest title within two edits of each unlisted spelling. DuckDB counts edits in bytes, so
-- each pair is first rewritten with one ASCII character per distinct code point.
-- uses: unmatched_plays
WITH paired AS (
    SELECT artist, song, title, song_id, event_rows,
           list_distinct(string_split(song || title, '')) AS alphabet
    FROM unmatched_plays JOIN staging_songs ON artist = artist_name
    WHERE artist != '' AND song != '' AND title != '' AND abs(length(song) - length(title)) <= 2
)
SELECT artist, song, title, song_id,
       levenshtein(
           array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(song, '')], ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(title, '')], '')
       )::INT AS distance,
       event_rows
FROM paired
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, title, song_id) = 1
