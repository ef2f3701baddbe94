WITH $product_tokens, $pairs
SELECT a AS product_id, row_number() OVER (PARTITION BY a ORDER BY freq DESC, b)::INT AS rank_no,
    b AS partner_id, freq, freq / freq_a AS confidence, lift
FROM pairs
WHERE freq >= 2 AND freq * n > freq_a * freq_b
QUALIFY rank_no <= 5
