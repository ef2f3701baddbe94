WITH RECURSIVE limits(min_count, min_support, max_length) AS (VALUES (10, 0.005, NULL)),
$leaf_rows, $category_tokens, $frequent_sets
SELECT array_to_string(items, ', ') AS itemsets, freq, support
FROM sets s
WHERE NOT EXISTS (
    SELECT 1 FROM sets l WHERE l.freq = s.freq AND len(l.items) > len(s.items) AND list_has_all(l.items, s.items)
)
