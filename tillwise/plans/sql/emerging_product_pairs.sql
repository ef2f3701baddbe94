WITH bought AS (
    SELECT DISTINCT order_id, product_id, max(order_date::DATE) OVER () - order_date::DATE AS age
    FROM order_lines JOIN order_headers USING (order_id)
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (
    SELECT greatest(1, count(DISTINCT order_id) FILTER (age BETWEEN 365 AND 729)) AS n_earlier,
        greatest(1, count(DISTINCT order_id) FILTER (age < 365)) AS n_recent
    FROM bought
),
counts AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b,
        count(*) FILTER (a.age BETWEEN 365 AND 729) AS freq_earlier, count(*) FILTER (a.age < 365) AS freq_recent
    FROM bought a JOIN bought b ON b.order_id = a.order_id AND b.product_id > a.product_id
    GROUP BY ALL
)
SELECT counts.*, freq_recent * n_earlier / nullif(freq_earlier * n_recent, 0) AS support_ratio,
    CASE
        WHEN freq_recent * n_earlier >= 2 * freq_earlier * n_recent THEN 'rising'
        WHEN 2 * freq_recent * n_earlier <= freq_earlier * n_recent THEN 'falling'
    END AS direction
FROM counts, sizes
WHERE (freq_earlier >= greatest(3, 0.0005 * n_earlier) OR freq_recent >= greatest(3, 0.0005 * n_recent))
    AND direction IS NOT NULL
