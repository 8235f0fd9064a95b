-- The named plays by the strictest match that finds their song.
-- uses: exact_song_counts, unmatched_plays, song_match_normalized, song_match_fuzzy
WITH judged AS (
    SELECT played.event_rows,
           CASE WHEN lost.reason IS NULL THEN 'exact'
                WHEN normal.song_id IS NOT NULL THEN 'normal_form'
                WHEN fuzzy.song_id IS NOT NULL THEN 'typo' ELSE 'none' END AS match_kind
    FROM exact_song_counts AS played
    LEFT JOIN unmatched_plays AS lost USING (artist, song)
    LEFT JOIN song_match_normalized AS normal USING (artist, song)
    LEFT JOIN song_match_fuzzy AS fuzzy USING (artist, song)
)
SELECT match_kind, count(*) AS spellings, sum(event_rows)::BIGINT AS event_rows,
       sum(event_rows) / (SELECT sum(event_rows) FROM judged) AS share
FROM judged
GROUP BY match_kind
