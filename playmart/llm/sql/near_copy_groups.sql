-- uses: document_words
WITH RECURSIVE sets AS (
    SELECT doc_id,
           list_sort(list_distinct([
               translate(array_to_string(words[i:i + 4], ' '),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               FOR i IN range(1, greatest(len(words) - 3, 2))])) AS shingles
    FROM document_words WHERE len(words) > 0),
elements AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id),
classes AS (
    SELECT doc_id, len(shingles) AS size, min(doc_id) OVER (PARTITION BY shingles) AS first_id
    FROM sets)
SELECT doc_id,
       coalesce(size, 0) AS n_shingles,
       min(other_id) AS component_id,
       coalesce(first_id, doc_id) AS class_id
FROM reached LEFT JOIN classes USING (doc_id)
GROUP BY doc_id, size, first_id
