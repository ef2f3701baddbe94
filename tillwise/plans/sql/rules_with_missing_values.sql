WITH $leaf_rows,
tokens AS (
    SELECT DISTINCT * FROM (
        SELECT order_id, unnest([leaf, '支付方式_' || payment, 'STATUS_' || status]) AS token FROM leaf_rows
    ) WHERE token IS NOT NULL
),
$set_counts, $rules,
usable AS (
    SELECT DISTINCT order_id, needs_payment, needs_status
    FROM leaf_rows
    JOIN (VALUES (false, false), (false, true), (true, false), (true, true)) needs(needs_payment, needs_status)
        ON (payment IS NOT NULL OR NOT needs_payment) AND (status IS NOT NULL OR NOT needs_status)
),
sizes AS (SELECT needs_payment, needs_status, count(*) AS n_usable FROM usable GROUP BY ALL),
counts AS (
    SELECT needs_payment, needs_status, items, count(*) AS held
    FROM token_sets JOIN usable USING (order_id) GROUP BY ALL
),
needs AS (
    SELECT *,
        list_has_any(items, (SELECT list(DISTINCT '支付方式_' || payment) FROM leaf_rows)) AS needs_payment,
        list_has_any(items, (SELECT list(DISTINCT 'STATUS_' || status) FROM leaf_rows)) AS needs_status
    FROM rules
)
SELECT antecedents, consequents, freq / n_usable AS support, freq / a.held AS confidence,
    freq * n_usable / (a.held * c.held) AS lift, n_usable / n AS representativity
FROM needs
JOIN sizes USING (needs_payment, needs_status)
JOIN (SELECT * RENAME (items AS lhs) FROM counts) a USING (needs_payment, needs_status, lhs)
JOIN (SELECT * RENAME (items AS rhs) FROM counts) c USING (needs_payment, needs_status, rhs)
WHERE freq >= 0.01 * n_usable AND freq >= 0.2 * a.held
