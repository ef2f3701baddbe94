WITH $dated_leaf_rows,
steps AS (
    SELECT order_id, lead(order_id) OVER (PARTITION BY shopper_id ORDER BY order_date, order_id) AS next_id
    FROM (SELECT DISTINCT order_id, shopper_id, order_date FROM dated_leaf_rows WHERE shopper_id IS NOT NULL)
    QUALIFY next_id IS NOT NULL
),
sources AS (
    SELECT order_id, leaf AS from_leaf, count(*) OVER (PARTITION BY leaf) AS n_from
    FROM steps JOIN leaf_rows USING (order_id)
),
targets AS (
    SELECT s.order_id, leaf AS to_leaf, count(*) OVER (PARTITION BY leaf) AS n_to
    FROM steps s JOIN leaf_rows b ON b.order_id = s.next_id
)
SELECT from_leaf, to_leaf, count(*) AS freq, count(*) / n_from AS confidence,
    count(*) / n_from / (n_to / (SELECT count(*) FROM steps)) AS lift
FROM sources JOIN targets USING (order_id)
GROUP BY from_leaf, to_leaf, n_from, n_to
