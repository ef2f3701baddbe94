tokens AS (
    SELECT DISTINCT order_id, unnest([leaf, 'STATUS_' || status]) AS token
    FROM leaf_rows
    WHERE status IN ('refunded', 'line_refunded')
)
