SELECT DISTINCT change_id, order_id, c.status, payment,
    (epoch_us(changed_at) - epoch_us(order_date)) // 1000000 AS delay_seconds
FROM status_changes c JOIN order_headers USING (order_id)
WHERE c.status IN ('refunded', 'line_refunded') AND changed_at BETWEEN order_date AND order_date + INTERVAL 30 DAYS
