WITH $order_periods
SELECT period AS year_quarter, count(*) AS count FROM order_periods WHERE grain = 'year_quarter' GROUP BY ALL
