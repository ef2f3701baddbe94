WITH $receipts,
skus AS (SELECT sku, min(product_id) AS product_id FROM products GROUP BY sku),
cart_entries AS (SELECT checkout_id, checkout_at, unnest(cart) AS entry FROM (SELECT DISTINCT * FROM web_checkouts)),
receipt_entries AS (
    SELECT receipt_no, order_date, unnest(skus) AS sku, unnest(json_extract(body, '$$.lines[*]')) AS entry
    FROM receipts JOIN documents USING (message_id)
    WHERE outcome = 'loaded'
),
sales AS (
    SELECT 'store' AS source, order_id::VARCHAR AS purchase, order_date AS bought_at, product_id, quantity
    FROM (SELECT DISTINCT * FROM order_headers) JOIN (SELECT DISTINCT * FROM order_lines) USING (order_id)
    UNION ALL
    SELECT 'web', checkout_id::VARCHAR, checkout_at, product_id, entry.quantity
    FROM cart_entries JOIN skus ON skus.sku = entry.sku
    UNION ALL
    SELECT 'franchise', receipt_no, order_date, product_id,
        CASE WHEN json_type(entry, '/quantity') LIKE '%BIGINT' THEN try_cast(entry ->> '/quantity' AS INT) END
    FROM receipt_entries JOIN skus USING (sku)
),
totals AS (
    SELECT channel, period, level[1] AS granularity, level[2] AS category,
        count(DISTINCT (source, purchase)) AS n_baskets, sum(greatest(quantity, 0))::BIGINT AS units
    FROM sales JOIN products USING (product_id) JOIN taxonomy USING (leaf),
        unnest([source, 'all']) channels(channel),
        unnest([strftime(bought_at, '%Y-%m'), year(bought_at) || 'Q' || quarter(bought_at), 'all']) periods(period),
        unnest([['leaf', leaf], ['parent', parent], ['all', 'all']]) levels(level)
    WHERE bought_at IS NOT NULL
    GROUP BY ALL
)
SELECT totals.*, totals.n_baskets / whole.n_baskets AS support
FROM totals JOIN (FROM totals WHERE granularity = 'all') whole USING (channel, period)
