WITH $leaf_rows, $latest_changes,
refunds AS (
    SELECT order_id, leaf, coalesce(c.status, b.status) AS current_status
    FROM leaf_rows b LEFT JOIN latest_changes c USING (order_id)
    WHERE current_status IN ('refunded', 'line_refunded')
)
SELECT leaf, current_status AS status, count(*) AS freq,
    count(*) / (SELECT count(DISTINCT order_id) FROM refunds) AS support
FROM refunds
GROUP BY leaf, current_status
