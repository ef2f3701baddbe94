WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
words AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, array_to_string(words[first:first + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS first FROM words WHERE side = 'item')
    WHERE len(words) > 0
),
document_windows AS (
    SELECT row_no, first, width, array_to_string(words[first:first + width - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS first
        FROM words, (SELECT DISTINCT width FROM item_windows)
        WHERE side = 'document'
    )
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT row_no, item_id, unnest(range(first, first + width)) AS place
        FROM document_windows JOIN item_windows USING (width, phrase)
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (row_no)
WHERE side = 'document'
