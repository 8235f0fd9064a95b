-- The facts, without their generated ids.
-- uses: songplay_candidates
SELECT * EXCLUDE (accepted) FROM songplay_candidates WHERE accepted
