WITH $dated_leaf_rows,
days AS (SELECT DISTINCT shopper_id, leaf, order_day FROM dated_leaf_rows WHERE shopper_id IS NOT NULL),
waits AS (
    SELECT leaf, lead(order_day) OVER own IS NOT NULL AS ended,
        coalesce(lead(order_day) OVER own, max(order_day) OVER ()) - order_day AS length
    FROM days
    WINDOW own AS (PARTITION BY shopper_id, leaf ORDER BY order_day)
),
lengths AS (
    SELECT leaf, length, count(*) AS n, count_if(ended) AS d,
        sum(count(*)) OVER (PARTITION BY leaf ORDER BY length DESC) AS r
    FROM waits
    GROUP BY leaf, length
)
SELECT leaf, horizon_days, sum(n)::BIGINT AS n_waits, sum(if(length <= horizon_days, d, 0))::BIGINT AS n_repurchased,
    1 - product(if(length <= horizon_days, 1 - d / r, 1)) AS repurchase_chance
FROM (SELECT *, unnest([7, 30, 90, 180, 365]) AS horizon_days FROM lengths)
GROUP BY leaf, horizon_days
