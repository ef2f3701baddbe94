WITH $leaf_months,
changes AS (
    SELECT leaf, n_baskets / nullif(lag(n_baskets) OVER (PARTITION BY leaf ORDER BY order_month), 0) - 1 AS change
    FROM leaf_months
    WHERE n_days = day(last_day(order_month))
),
rates AS (
    SELECT leaf, count(*)::INT AS n_changes, round(avg(change), 10) AS growth_rate
    FROM changes WHERE change IS NOT NULL GROUP BY leaf
)
SELECT *, row_number() OVER (ORDER BY growth_rate DESC, leaf)::INT AS rank_no FROM rates
