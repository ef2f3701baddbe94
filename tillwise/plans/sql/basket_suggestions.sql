WITH RECURSIVE limits(min_count, min_support, max_length) AS (VALUES (5, 0.0005, 3)),
$product_tokens, $frequent_sets, $rules,
fired AS (
    SELECT unnest(holders) AS order_id, rhs[1] AS token, confidence
    FROM rules JOIN grown ON grown.items = lhs
    WHERE len(rhs) = 1 AND freq >= 0.3 * lhs_freq
)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY max(confidence) DESC, token)::INT AS rank_no,
    token AS product_id, max(confidence) AS confidence, count(*) AS n_rules
FROM fired ANTI JOIN tokens USING (order_id, token)
GROUP BY order_id, token
QUALIFY rank_no <= 3
