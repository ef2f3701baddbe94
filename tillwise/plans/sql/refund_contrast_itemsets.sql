WITH $leaf_rows, $payment_tokens, $token_sets,
baskets AS (
    SELECT DISTINCT order_id, status IN ('refunded', 'line_refunded') AS refund FROM leaf_rows WHERE status IS NOT NULL
),
overall AS (SELECT count(*) AS n, count(*) FILTER (refund) AS all_refunds FROM baskets),
counts AS (
    SELECT items, count(*) AS freq, count(*) FILTER (refund) AS n_refunds
    FROM token_sets JOIN baskets USING (order_id) GROUP BY items
)
SELECT array_to_string(items, ', ') AS itemsets, freq, n_refunds, n_refunds / freq AS refund_rate,
    n_refunds * n / (freq * all_refunds) AS lift
FROM counts, overall
WHERE n_refunds >= greatest(3, 0.005 * all_refunds) AND 2 * n_refunds * n >= 3 * freq * all_refunds
