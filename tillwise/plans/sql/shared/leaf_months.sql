$leaf_days,
leaf_months AS (
    SELECT leaf, date_trunc('month', order_day)::DATE AS order_month,
        sum(n_baskets)::BIGINT AS n_baskets, count(*) AS n_days
    FROM leaf_days
    GROUP BY ALL
)
