WITH sizes AS (
    SELECT h.order_id, count(DISTINCT l.product_id) AS product, count(DISTINCT t.leaf) AS leaf,
        count(DISTINCT t.parent) AS parent
    FROM order_headers h
    LEFT JOIN order_lines l ON l.order_id = h.order_id
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN taxonomy t ON t.leaf = p.leaf
    GROUP BY h.order_id
)
SELECT granularity, basket_size, count(*) AS n_orders, count(*) / (SELECT count(*) FROM sizes) AS share
FROM (
    SELECT unnest(['product', 'leaf', 'parent']) AS granularity, unnest([product, leaf, parent])::INT AS basket_size
    FROM sizes
)
GROUP BY granularity, basket_size
