-- Songs for the unlisted spellings whose normal form the catalogue has.
-- uses: unmatched_plays
WITH spellings AS (
    SELECT *, [trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n]+', ' ', 'g'), ' ')
               FOR name IN [artist, song]] AS normal
    FROM (FROM unmatched_plays
          UNION ALL BY NAME SELECT artist_name AS artist, title AS song, song_id FROM staging_songs)
    WHERE normal[1] != '' AND normal[2] != ''
)
SELECT played.artist, played.song, min(listed.song_id) AS song_id,
       count(DISTINCT listed.song_id) AS candidates, played.event_rows
FROM spellings AS played JOIN spellings AS listed USING (normal)
WHERE played.song_id IS NULL AND listed.song_id IS NOT NULL
GROUP BY ALL
