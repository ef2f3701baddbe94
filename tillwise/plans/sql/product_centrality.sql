WITH RECURSIVE $product_tokens, $pairs,
links AS (SELECT a, b, freq / sum(freq) OVER (PARTITION BY a) AS share FROM pairs WHERE freq >= 2),
nodes AS (SELECT a AS product_id, count(*) AS n_links, count(*) OVER () AS k FROM links GROUP BY a),
-- After 160 steps of the power method the error is below 1e-11.
steps AS (
    SELECT 0 AS step, product_id, k, 1 / k AS score FROM nodes
    UNION ALL
    SELECT step + 1, b, k, 0.15::DOUBLE / k + 0.85 * sum(score * share)
    FROM steps JOIN links ON a = product_id
    WHERE step < 160
    GROUP BY step, b, k
)
SELECT product_id, n_links, score FROM steps JOIN nodes USING (product_id) WHERE step = 160
