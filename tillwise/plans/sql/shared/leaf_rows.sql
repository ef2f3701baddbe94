-- One row per basket and leaf, with the order's header.
leaf_rows AS (
    SELECT DISTINCT h.*, t.leaf, t.parent
    FROM order_headers h
    JOIN order_lines l ON l.order_id = h.order_id
    JOIN products p ON p.product_id = l.product_id
    JOIN taxonomy t ON t.leaf = p.leaf
)
