WITH RECURSIVE limits(min_count, min_support, max_length) AS (VALUES (5, 0.001, NULL)),
$product_tokens, $frequent_sets, $rules
SELECT lhs AS antecedents, rhs AS consequents, freq, support, confidence, lift,
    (confidence + freq / rhs_freq) / 2 AS kulczynski
FROM rules
WHERE confidence >= 0.5
