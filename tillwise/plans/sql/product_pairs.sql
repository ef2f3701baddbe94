WITH $product_tokens, $pairs
SELECT a AS product_a, b AS product_b, freq, freq / n AS support, lift
FROM pairs
WHERE a < b AND freq >= greatest(3, 0.0001 * n)
