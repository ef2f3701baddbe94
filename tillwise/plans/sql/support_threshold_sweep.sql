WITH $leaf_rows, $category_tokens, $set_counts,
grid AS (
    SELECT min_per_mille, unnest([1, 2, 3]) AS set_length
    FROM (SELECT unnest([1, 2, 5, 10, 20, 50]) AS min_per_mille)
)
SELECT min_per_mille, set_length, count(DISTINCT items) AS n_itemsets, count(DISTINCT order_id) AS n_covered
FROM grid
LEFT JOIN (sets JOIN token_sets USING (items)) ON len(items) = set_length AND freq * 1000 >= min_per_mille * n
GROUP BY ALL
