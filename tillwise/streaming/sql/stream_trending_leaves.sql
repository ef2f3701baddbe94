WITH $web_leaf_rows,
months AS (
    SELECT leaf, date_trunc('month', checkout_at) AS month_start, count(*) AS n
    FROM web_leaf_rows WHERE checkout_at IS NOT NULL GROUP BY ALL
)
SELECT strftime(m.month_start, '%Y-%m') AS year_month,
    row_number() OVER (PARTITION BY m.month_start ORDER BY m.n / e.n DESC, m.leaf)::INT AS rank_no,
    m.leaf, m.n AS n_baskets, e.n AS n_previous, m.n / e.n - 1 AS growth_rate
FROM months m JOIN months e ON e.leaf = m.leaf AND e.month_start = m.month_start - INTERVAL 1 MONTH
QUALIFY rank_no <= 5
