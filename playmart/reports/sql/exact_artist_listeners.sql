-- Each artist's true monthly and all-time listeners.
-- uses: distinct_plays
SELECT artist, period, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM (SELECT *, unnest([strftime(played_at, '%Y-%m'), 'all']) AS period FROM distinct_plays)
GROUP BY ALL
