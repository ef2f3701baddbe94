WITH $leaf_months
SELECT leaf, strftime(order_month, '%Y-%m') AS year_month, n_baskets,
    n_baskets / nullif(lag(n_baskets) OVER in_time, 0) - 1 AS month_change,
    n_baskets / nullif(lag(n_baskets, 12) OVER in_time, 0) - 1 AS year_change
FROM leaf_months
WINDOW in_time AS (PARTITION BY leaf ORDER BY order_month)
