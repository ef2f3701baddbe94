WITH loads AS (
    SELECT year(received_at) AS load_year FROM order_headers UNION SELECT year(received_at) FROM order_lines
),
-- An order as it stands after each load is taken as a basket of its own.
leaf_rows AS (
    SELECT DISTINCT {'load_year': load_year, 'id': h.order_id} AS order_id, t.leaf, t.parent
    FROM order_headers h
    JOIN order_lines l ON l.order_id = h.order_id
    JOIN products p ON p.product_id = l.product_id
    JOIN taxonomy t ON t.leaf = p.leaf
    JOIN loads ON load_year >= year(greatest(h.received_at, l.received_at))
),
$category_tokens, $token_sets,
totals AS (SELECT order_id.load_year AS load_year, count(DISTINCT order_id) AS n FROM leaf_rows GROUP BY ALL)
SELECT load_year::INT AS load_year, array_to_string(items, ', ') AS itemsets, count(*) AS freq, count(*) / n AS support
FROM token_sets JOIN totals ON load_year = order_id.load_year
GROUP BY load_year, items, n
HAVING count(*) >= 0.02 * n
