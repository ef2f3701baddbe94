WITH ages AS (
    SELECT DISTINCT order_id, max(order_date::DATE) OVER () - order_date::DATE AS age FROM order_headers
),
counts AS (
    SELECT leaf, product_id, count(DISTINCT order_id) FILTER (age BETWEEN 365 AND 729) AS n_earlier,
        count(DISTINCT order_id) FILTER (age < 365) AS n_recent
    FROM ages JOIN order_lines USING (order_id) JOIN products USING (product_id) JOIN taxonomy USING (leaf)
    GROUP BY ALL
)
SELECT leaf, row_number() OVER (PARTITION BY leaf ORDER BY n_recent / n_earlier DESC, product_id)::INT AS rank_no,
    product_id, n_earlier, n_recent, n_recent / n_earlier - 1 AS growth_rate
FROM counts
WHERE n_earlier >= 5
QUALIFY rank_no <= 3
