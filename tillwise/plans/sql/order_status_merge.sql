WITH $latest_changes
SELECT DISTINCT order_id, coalesce(c.status, h.status) AS status, changed_at, coalesce(n_changes, 0) AS n_changes
FROM order_headers h LEFT JOIN latest_changes c USING (order_id)
