WITH RECURSIVE limits(min_count, min_support, max_length) AS (VALUES (5, 0.0005, NULL)),
$product_tokens, $frequent_sets
SELECT items AS product_ids, freq, support FROM sets
