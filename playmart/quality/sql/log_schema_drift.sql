-- The top-level keys and value types of the raw log.
-- uses: delivered_lines
WITH members AS (
    SELECT file_path, line_no, delivered_at, member.key AS json_key,
           last(member.type ORDER BY member.id) AS kind
    FROM (FROM delivered_lines WHERE source = 'log' AND is_object), json_each(line) AS member
    GROUP BY ALL
)
SELECT json_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS line_count, count(DISTINCT file_path) AS file_count,
       min(delivered_at) AS first_delivered,
       json_key IN (SELECT json_path[4:-3] FROM log_paths) AS mapped
FROM members
GROUP BY json_key, json_type
