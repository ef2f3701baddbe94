WITH sold AS (
    SELECT DISTINCT order_id, order_date::DATE AS day, product_id, leaf
    FROM order_headers JOIN order_lines USING (order_id) JOIN products USING (product_id) JOIN taxonomy USING (leaf)
    WHERE order_date IS NOT NULL
),
-- Every product on every day of its leaf.
days AS (
    SELECT product_id, day, baskets, coalesce(freq, 0) AS freq,
        count(freq) OVER (PARTITION BY product_id ORDER BY day) AS sales_so_far
    FROM (SELECT DISTINCT product_id, leaf FROM sold)
    JOIN (SELECT leaf, day, count(DISTINCT order_id) AS baskets FROM sold GROUP BY ALL) USING (leaf)
    LEFT JOIN (SELECT product_id, day, count(*) AS freq FROM sold GROUP BY ALL) USING (product_id, day)
),
kinds AS (
    SELECT *, CASE
        WHEN freq > 0 OR sum(baskets) OVER silence * sum(freq) OVER own < 12 * sum(baskets) OVER own THEN 'selling'
        WHEN sales_so_far = 0 THEN 'not_yet'
        WHEN sales_so_far = max(sales_so_far) OVER own THEN 'ended'
        ELSE 'pause'
    END AS kind
    FROM days
    WINDOW own AS (PARTITION BY product_id), silence AS (PARTITION BY product_id, sales_so_far, freq = 0)
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
        - row_number() OVER (PARTITION BY product_id, kind ORDER BY day) AS run
    FROM kinds
)
SELECT product_id, min(day) AS first_day, max(day) AS last_day, kind,
    sum(baskets)::BIGINT AS leaf_baskets, sum(freq)::BIGINT AS freq
FROM runs
GROUP BY product_id, kind, run
