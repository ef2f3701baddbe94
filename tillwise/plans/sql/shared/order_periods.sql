order_periods AS (
    SELECT *, unnest(['year_month', 'year_quarter', 'day_of_week']) AS grain,
        unnest([
            strftime(order_date, '%Y-%m'), year(order_date) || 'Q' || quarter(order_date), dayname(order_date)
        ]) AS period
    FROM (SELECT DISTINCT * FROM order_headers WHERE order_date IS NOT NULL)
)
