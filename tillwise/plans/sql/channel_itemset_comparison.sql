WITH $leaf_rows, $web_leaf_rows,
tokens AS (
    SELECT {'web': false, 'id': leaf_rows.order_id} AS order_id, leaf AS token FROM leaf_rows
    UNION ALL
    SELECT {'web': true, 'id': checkout_id}, leaf FROM web_leaf_rows
),
$token_sets,
counts AS (
    SELECT items, count(*) FILTER (NOT order_id.web) AS store_freq, count(*) FILTER (order_id.web) AS web_freq
    FROM token_sets GROUP BY items
),
supports AS (
    SELECT array_to_string(items, ', ') AS itemsets, store_freq, web_freq,
        store_freq / (SELECT nullif(count(DISTINCT order_id), 0) FROM leaf_rows) AS store_support,
        web_freq / (SELECT nullif(count(DISTINCT checkout_id), 0) FROM web_leaf_rows) AS web_support
    FROM counts
)
SELECT * FROM supports WHERE store_support >= 0.01 OR web_support >= 0.01
