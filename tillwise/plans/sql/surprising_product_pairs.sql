WITH tokens AS (
    SELECT DISTINCT order_id, product_id AS token, leaf
    FROM order_lines JOIN products USING (product_id) JOIN taxonomy USING (leaf)
),
$pairs,
leaves AS (SELECT DISTINCT order_id, leaf FROM tokens),
together AS (
    SELECT l.leaf AS one, r.leaf AS other, count(*) AS held FROM leaves l JOIN leaves r USING (order_id) GROUP BY ALL
),
scaled AS (
    SELECT a, b, freq, joint.held * freq_a * freq_b AS numerator, own_a.held * own_b.held AS denominator
    FROM pairs
    JOIN products x ON x.product_id = a
    JOIN products y ON y.product_id = b AND y.leaf <> x.leaf
    JOIN together joint ON joint.one = x.leaf AND joint.other = y.leaf
    JOIN together own_a ON own_a.one = x.leaf AND own_a.other = x.leaf
    JOIN together own_b ON own_b.one = y.leaf AND own_b.other = y.leaf
    WHERE a < b AND freq >= greatest(3, 0.0001 * n)
)
SELECT a AS product_a, b AS product_b, freq, numerator / denominator AS expected,
    freq * denominator / numerator AS interest
FROM scaled
WHERE freq * denominator >= 2 * numerator
