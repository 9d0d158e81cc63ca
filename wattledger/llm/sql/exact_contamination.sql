-- The words of each document that lie in an exact occurrence of a ten-word window of a benchmark item.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[start : start + 9], ' ')
                   FOR start IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split
    WHERE is_item AND len(words) > 0
),
runs AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[first : first + size - 1], ' ')
                   FOR first IN range(1, len(words) - size + 2)]) AS phrase
    FROM split
    JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS position FROM runs JOIN windows USING (size, phrase)
),
found AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.doc_id IS NOT NULL AS contaminated
FROM split
LEFT JOIN found ON found.doc_id = id
WHERE NOT is_item
