WITH $web_leaf_rows,
leaf_rows AS (SELECT checkout_id AS order_id, leaf, parent FROM web_leaf_rows),
$category_tokens, $set_counts
SELECT array_to_string(items, ', ') AS itemsets, freq, support FROM sets WHERE freq >= 0.02 * n
