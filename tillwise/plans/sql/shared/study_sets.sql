study_sets AS (
    (WITH $category_tokens, $set_counts SELECT 'category_study' AS study, * FROM sets WHERE freq >= 0.02 * n)
    UNION ALL
    (WITH $payment_tokens, $set_counts SELECT 'payment_study', * FROM sets WHERE freq >= 0.01 * n)
    UNION ALL
    (WITH $refund_tokens, $set_counts SELECT 'refund_study', * FROM sets WHERE freq >= 0.005 * n)
)
