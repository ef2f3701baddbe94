WITH $order_periods
SELECT grain, period, count(*) AS n_orders, count(*) FILTER (received_at > order_date + INTERVAL 24 HOURS) AS n_late
FROM order_periods
GROUP BY ALL
