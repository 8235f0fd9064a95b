-- Catalogue lines as text, with a '^' (5E) for each byte outside a valid UTF-8 sequence.
SELECT file_path, line_no, delivered_at, sequences,
       decode(unhex(coalesce(array_to_string(
           [if(length(s) = 2 AND s >= '80', '5E', s) FOR s IN sequences], ''), ''))) AS line
FROM (
    SELECT *, regexp_extract_all(hex(raw_line),
        '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB].'
        || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].|..') AS sequences
    FROM song_lines
)
