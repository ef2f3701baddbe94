WITH $leaf_months,
span AS (SELECT * FROM leaf_months WHERE order_month < (SELECT max(order_month) FROM leaf_months)),
trends AS (
    SELECT m.leaf, m.order_month, m.n_baskets,
        CASE WHEN count(*) = 13
            THEN sum(o.n_baskets / if(abs(date_diff('month', m.order_month, o.order_month)) = 6, 2, 1)) / 12
        END AS trend
    FROM span m JOIN span o ON o.leaf = m.leaf AND abs(date_diff('month', m.order_month, o.order_month)) <= 6
    GROUP BY m.leaf, m.order_month, m.n_baskets
)
SELECT leaf, strftime(order_month, '%Y-%m') AS year_month, n_baskets, trend,
    avg(n_baskets / nullif(trend, 0)) OVER (PARTITION BY leaf, month(order_month)) AS seasonal_factor,
    n_baskets / nullif(seasonal_factor, 0) AS adjusted
FROM trends
