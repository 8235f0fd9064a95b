-- Each line that a load accepts, with its values by column name.
-- uses: delivered_values
SELECT source, file_path, line_no, map_from_entries(list((name, value))) AS record
FROM delivered_values
GROUP BY ALL
HAVING count(fault) = 0
