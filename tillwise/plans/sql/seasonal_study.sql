WITH $order_periods
SELECT grain, period, count(*) AS count FROM order_periods GROUP BY ALL
