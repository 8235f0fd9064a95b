-- Each rejected line with its first fault.
-- uses: delivered_lines, delivered_values
SELECT source, file_path, line_no, 'bad_json' AS reason, NULL::TEXT AS column_name
FROM delivered_lines
WHERE NOT is_object
UNION ALL
SELECT source, file_path, line_no, min(fault), first(name ORDER BY fault, name)
FROM delivered_values
WHERE fault IS NOT NULL
GROUP BY ALL
