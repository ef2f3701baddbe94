WITH $leaf_rows, $category_tokens, $set_counts, $rules
SELECT antecedents, consequents, support, confidence, lift
FROM rules
WHERE freq >= 0.02 * n AND confidence >= 0.5 AND NOT $sets_a_leaf_against_its_parent
