WITH $leaf_days,
baselines AS (
    SELECT d.leaf, d.order_day, d.n_baskets, median(e.n_baskets) AS baseline
    FROM (SELECT *, unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS back FROM leaf_days) d
    JOIN leaf_days e ON e.leaf = d.leaf AND e.order_day = d.order_day - d.back
    GROUP BY d.leaf, d.order_day, d.n_baskets
    HAVING count(*) = 8
)
SELECT *, (n_baskets - baseline) / sqrt(baseline + 1) AS score FROM baselines WHERE abs(score) >= 4
