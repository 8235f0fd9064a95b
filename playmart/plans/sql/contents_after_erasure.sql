-- A warehouse's contents, and those of a rebuild without the users who asked to be erased.
WITH remaining AS (FROM staging_events ANTI JOIN erasure_requests USING (userid))
SELECT item, built.amount AS count_before, rebuilt.amount AS count_after
FROM ({{erasable_contents}}) built
JOIN (WITH staging_events AS (FROM remaining) FROM ({{erasable_contents}})) rebuilt USING (item)
