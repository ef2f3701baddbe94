WITH RECURSIVE limits(min_count, min_support, max_length) AS (VALUES (5, 0.001, 3)),
bought AS (
    SELECT DISTINCT order_id, product_id AS token, order_date < TIMESTAMP '2025-01-01' AS early
    FROM order_lines JOIN order_headers USING (order_id)
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
),
tokens AS (SELECT order_id, token FROM bought WHERE early),
$frequent_sets, $rules,
later AS (SELECT token, list(token) OVER (PARTITION BY order_id) AS held FROM bought WHERE NOT early)
SELECT lhs AS antecedents, rhs[1] AS consequent, confidence AS train_confidence, count(held) AS test_fired,
    count(*) FILTER (list_has_all(held, rhs)) AS test_hits, test_hits / nullif(test_fired, 0) AS test_confidence
FROM rules LEFT JOIN later ON later.token = lhs[1] AND list_has_all(held, lhs)
WHERE len(rhs) = 1 AND freq >= 0.3 * lhs_freq
GROUP BY lhs, rhs, confidence
