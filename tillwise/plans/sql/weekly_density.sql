WITH $order_periods
SELECT period AS day_of_week, count(*) AS count FROM order_periods WHERE grain = 'day_of_week' GROUP BY ALL
