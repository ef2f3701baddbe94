WITH RECURSIVE $dated_leaf_rows,
purchases AS (SELECT DISTINCT shopper_id, leaf, order_day FROM dated_leaf_rows WHERE shopper_id IS NOT NULL),
shoppers AS (SELECT count(DISTINCT shopper_id) AS n FROM purchases),
-- The day on which each shopper first completes a pattern. Only frequent patterns are extended.
shown AS (
    SELECT [leaf] AS leaves, shopper_id, min(order_day) AS done FROM purchases GROUP BY ALL
    UNION ALL
    SELECT list_append(s.leaves, p.leaf), s.shopper_id, min(p.order_day)
    FROM (
        SELECT * FROM shown, shoppers WHERE len(leaves) < 4 QUALIFY count(*) OVER (PARTITION BY leaves) >= 0.1 * n
    ) s
    JOIN purchases p ON p.shopper_id = s.shopper_id AND p.order_day > s.done
    GROUP BY s.leaves, p.leaf, s.shopper_id
)
SELECT leaves, count(*) AS n_shoppers, count(*) / n AS support
FROM shown, shoppers
WHERE len(leaves) > 1
GROUP BY leaves, n
HAVING count(*) >= 0.1 * n
