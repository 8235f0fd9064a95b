-- The users dimension.
-- uses: user_candidates
SELECT * EXCLUDE (accepted) FROM user_candidates WHERE accepted
