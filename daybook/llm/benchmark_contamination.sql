WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0),
runs AS (
    SELECT is_item, id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[n:n + width - 1], ' ')
                   FOR n IN generate_series(1, len(words) - width + 1)]) AS run
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
),
hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id,
           unnest(range(document.start, document.start + item.width)) AS word_no
    FROM runs document JOIN runs item USING (run)
    WHERE item.is_item AND NOT document.is_item
),
found AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN found USING (id)
WHERE NOT is_item
