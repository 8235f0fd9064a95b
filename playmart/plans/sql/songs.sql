-- The songs dimension.
-- uses: song_candidates
SELECT * EXCLUDE (accepted) FROM song_candidates WHERE accepted
