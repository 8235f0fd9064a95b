-- The five most played artists of each location.
-- uses: songplays, artists
SELECT location, row_number() OVER (place ORDER BY plays DESC, artist_id)::INT AS position, artist_id,
       name, plays, listeners, plays / sum(plays) OVER place AS share
FROM (SELECT location, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM songplays WHERE location IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT artist_id, min(name) AS name FROM artists GROUP BY ALL) USING (artist_id)
WINDOW place AS (PARTITION BY location)
QUALIFY position <= 5
