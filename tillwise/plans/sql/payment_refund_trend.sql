WITH $dated_leaf_rows,
shares AS (
    SELECT parent, quarter_no, year_quarter, payment, count(*) AS n_baskets,
        count(*) / sum(count(*)) OVER (PARTITION BY parent, quarter_no) AS payment_share,
        avg((status IN ('refunded', 'line_refunded'))::INT) AS refund_rate
    FROM (SELECT DISTINCT * EXCLUDE (leaf) FROM dated_leaf_rows WHERE payment IS NOT NULL)
    GROUP BY parent, quarter_no, year_quarter, payment
)
SELECT parent, year_quarter, payment, n_baskets, payment_share,
    (
        SELECT sum(if(e.payment = s.payment, e.payment_share, 0))
        FROM shares e WHERE e.parent = s.parent AND e.quarter_no = s.quarter_no - 1
    ) AS previous_share,
    refund_rate
FROM shares s
