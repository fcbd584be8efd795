WITH texts AS (
    SELECT doc_id, NULL::VARCHAR AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
    FROM worded
    WHERE item_id IS NOT NULL AND len(words) > 0
),
document_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) + 1)) AS place,
           unnest([words[n:n + width - 1] FOR n IN range(1, len(words) + 1)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM item_windows)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM document_windows JOIN item_windows USING (width, passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
