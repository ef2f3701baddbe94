WITH leaf_rows AS (
    SELECT l_orderkey AS order_id, p_brand AS leaf, p_type AS parent
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE p_brand IS NOT NULL AND p_type IS NOT NULL
),
$category_tokens, $set_counts
SELECT array_to_string(items, ', ') AS itemsets, freq, support FROM sets WHERE freq >= 0.02 * n
