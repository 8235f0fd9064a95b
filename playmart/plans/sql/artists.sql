-- The artists dimension.
-- uses: artist_candidates
SELECT * EXCLUDE (accepted, coordinates) FROM artist_candidates WHERE accepted
