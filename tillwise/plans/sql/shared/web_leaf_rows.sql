-- One row per web basket and leaf.
web_leaf_rows AS (
    SELECT DISTINCT checkout_id, checkout_at, received_at, t.leaf, t.parent
    FROM (SELECT checkout_id, checkout_at, received_at, unnest(cart) AS entry FROM web_checkouts) c
    JOIN products p ON p.sku = c.entry.sku
    JOIN taxonomy t ON t.leaf = p.leaf
)
