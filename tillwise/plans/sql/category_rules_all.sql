WITH $leaf_rows, $category_tokens, $set_counts, $rules
SELECT antecedents, consequents, $all_measures
FROM rules
WHERE freq >= 0.02 * n
