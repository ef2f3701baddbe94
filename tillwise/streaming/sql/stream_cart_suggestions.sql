WITH $product_tokens, $pairs,
carts AS (
    SELECT DISTINCT checkout_id, product_id
    FROM (SELECT checkout_id, unnest(cart) AS entry FROM web_checkouts) c JOIN products p ON p.sku = c.entry.sku
)
SELECT c.checkout_id, b AS product_id, a AS because_of, freq / freq_a AS confidence
FROM carts c
JOIN pairs ON a = c.product_id
ANTI JOIN carts held ON held.checkout_id = c.checkout_id AND held.product_id = b
WHERE freq >= greatest(5, 0.0005 * n, 0.3 * freq_a)
QUALIFY row_number() OVER (PARTITION BY c.checkout_id ORDER BY freq / freq_a DESC, b, a) = 1
