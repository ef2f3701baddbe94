WITH $web_leaf_rows,
windowed AS (
    SELECT checkout_id, leaf, date_trunc('week', checkout_at)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM web_leaf_rows
    WHERE received_at BETWEEN checkout_at AND checkout_at + INTERVAL 7 DAYS
),
sizes AS (SELECT window_start, count(DISTINCT checkout_id) AS n FROM windowed GROUP BY ALL)
SELECT window_start, a.leaf AS leaf_a, b.leaf AS leaf_b, count(*) AS freq, count(*) / n AS support
FROM windowed a JOIN windowed b USING (window_start, checkout_id) JOIN sizes USING (window_start)
WHERE a.leaf < b.leaf
GROUP BY window_start, a.leaf, b.leaf, n
HAVING count(*) >= greatest(2, 0.02 * n)
