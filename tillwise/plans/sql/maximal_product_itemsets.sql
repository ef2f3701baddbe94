WITH RECURSIVE limits(min_count, min_support, max_length) AS (VALUES (5, 0.001, NULL)),
$product_tokens, $frequent_sets
SELECT items AS product_ids, freq, support
FROM sets s
WHERE NOT EXISTS (SELECT 1 FROM sets l WHERE len(l.items) > len(s.items) AND list_has_all(l.items, s.items))
