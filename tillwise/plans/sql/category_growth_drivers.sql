WITH sold AS (
    SELECT order_id, leaf, quantity, amount_cents, year(order_date) * 4 + quarter(order_date) AS quarter_no,
        year(order_date) || 'Q' || quarter(order_date) AS year_quarter
    FROM (SELECT DISTINCT * FROM order_lines)
    JOIN (SELECT DISTINCT order_id, order_date FROM order_headers) USING (order_id)
    JOIN products USING (product_id)
    JOIN taxonomy USING (leaf)
    WHERE quantity > 0 AND amount_cents > 0 AND order_date IS NOT NULL
),
series AS (
    SELECT leaf, quarter_no, year_quarter, traffic, count(DISTINCT order_id) AS baskets, sum(quantity) AS units,
        sum(amount_cents)::BIGINT AS revenue
    FROM sold JOIN (SELECT quarter_no, count(DISTINCT order_id) AS traffic FROM sold GROUP BY ALL) USING (quarter_no)
    GROUP BY ALL
)
SELECT s.leaf, s.year_quarter, s.revenue AS revenue_cents, s.revenue / e.revenue AS revenue_ratio,
    s.traffic / e.traffic AS traffic_factor, (s.baskets / s.traffic) / (e.baskets / e.traffic) AS share_factor,
    (s.units / s.baskets) / (e.units / e.baskets) AS quantity_factor,
    (s.revenue / s.units) / (e.revenue / e.units) AS price_factor
FROM series s LEFT JOIN series e ON e.leaf = s.leaf AND e.quarter_no = s.quarter_no - 1
