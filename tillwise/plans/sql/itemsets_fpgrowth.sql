WITH RECURSIVE limits(min_count, min_support, max_length) AS (VALUES (1, 0.02, NULL)),
$leaf_rows, $category_tokens, $frequent_sets
SELECT array_to_string(items, ', ') AS itemsets, freq, support FROM sets
