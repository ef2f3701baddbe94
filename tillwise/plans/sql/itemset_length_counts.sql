WITH RECURSIVE limits(min_count, min_support, max_length) AS (VALUES (1, 0.02, NULL)),
$leaf_rows, $category_tokens, $frequent_sets
SELECT len(items)::INT AS set_length, count(*) AS n_itemsets, max(support) AS max_support FROM sets GROUP BY 1
