$dated_leaf_rows,
-- Every leaf on every day from the earliest basket to the latest.
leaf_days AS (
    SELECT leaf, order_day, count(order_id) AS n_baskets
    FROM (SELECT DISTINCT leaf FROM dated_leaf_rows)
    JOIN (
        SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
        FROM dated_leaf_rows
    ) ON true
    LEFT JOIN dated_leaf_rows USING (leaf, order_day)
    GROUP BY ALL
)
