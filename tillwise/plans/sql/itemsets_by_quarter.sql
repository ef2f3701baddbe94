WITH $dated_leaf_rows, $category_tokens, $token_sets,
baskets AS (
    SELECT *, count(*) OVER (PARTITION BY year_quarter) AS n, count(*) OVER () AS n_all
    FROM (SELECT DISTINCT order_id, year_quarter FROM dated_leaf_rows)
)
SELECT year_quarter, array_to_string(items, ', ') AS itemsets, count(*) AS freq, count(*) / n AS support,
    sum(count(*)) OVER (PARTITION BY items) * 50 < n_all AS local_only
FROM token_sets JOIN baskets USING (order_id)
GROUP BY year_quarter, items, n, n_all
QUALIFY count(*) >= 0.02 * n
