-- All pairs of users with ten songs or more and a Jaccard similarity of at least a half.
-- uses: distinct_plays
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY userid) AS size
    FROM (SELECT DISTINCT userid, artist, song FROM distinct_plays)
    QUALIFY size >= 10
)
SELECT a.userid AS userid_a, b.userid AS userid_b, count(*) AS shared_songs,
       count(*) / (min(a.size + b.size) - count(*)) AS jaccard
FROM heard AS a JOIN heard AS b USING (artist, song)
WHERE a.userid < b.userid
GROUP BY ALL
HAVING jaccard >= 0.5
