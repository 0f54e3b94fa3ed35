WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingled AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 4], ' ')
                   FOR n IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT source, target
    FROM (SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS common
          FROM shingled one JOIN shingled other USING (shingle)
          GROUP BY ALL)
    JOIN sizes one ON one.doc_id = source
    JOIN sizes other ON other.doc_id = target
    WHERE 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)
),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY ALL
