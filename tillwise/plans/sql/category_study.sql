WITH $leaf_rows, $category_tokens, $set_counts
SELECT array_to_string(items, ', ') AS itemsets, freq, support FROM sets WHERE freq >= 0.02 * n
