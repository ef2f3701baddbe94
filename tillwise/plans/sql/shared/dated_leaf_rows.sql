$leaf_rows,
dated_leaf_rows AS (
    SELECT *,
        order_date::DATE AS order_day,
        date_trunc('month', order_date)::DATE AS order_month,
        year(order_date) * 4 + quarter(order_date) AS quarter_no,
        year(order_date) || 'Q' || quarter(order_date) AS year_quarter
    FROM leaf_rows
    WHERE order_date IS NOT NULL
)
