-- The ten artists that share most sessions with each artist.
-- uses: distinct_plays
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT userid, sessionid, artist FROM distinct_plays)
), shared AS (
    SELECT one.artist, other.artist AS other_artist, count(*) AS shared_sessions,
           count(*) / sqrt(min(one.sessions * other.sessions)) AS cosine
    FROM heard AS one JOIN heard AS other USING (userid, sessionid)
    WHERE one.artist != other.artist
    GROUP BY ALL
    HAVING shared_sessions >= 2
)
SELECT artist,
       row_number() OVER (PARTITION BY artist ORDER BY shared_sessions DESC, other_artist)::INT
           AS position,
       other_artist, shared_sessions, cosine
FROM shared
QUALIFY position <= 10
