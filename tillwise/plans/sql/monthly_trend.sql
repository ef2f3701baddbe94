WITH $order_periods
SELECT period AS year_month, count(*) AS count FROM order_periods WHERE grain = 'year_month' GROUP BY ALL
