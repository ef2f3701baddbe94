WITH bought AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS n FROM bought),
items AS (
    SELECT product_id, t.leaf, count(*) AS own
    FROM bought LEFT JOIN products p USING (product_id) LEFT JOIN taxonomy t ON t.leaf = p.leaf
    GROUP BY ALL
),
pairs AS MATERIALIZED (
    SELECT a.product_id, i.leaf, own, b.product_id AS other, count(*) AS freq
    FROM items i JOIN bought a USING (product_id) JOIN bought b USING (order_id)
    WHERE i.leaf IS NOT NULL AND own >= 5 AND 10000 * own >= (SELECT n FROM total)
    GROUP BY ALL
),
profiles AS MATERIALIZED (
    SELECT p.product_id, p.leaf, p.own, other,
        freq / sqrt(q.own) / sqrt(sum(freq * freq / q.own) OVER (PARTITION BY p.product_id)) AS weight
    FROM pairs p JOIN items q ON q.product_id = other
    WHERE q.leaf IS DISTINCT FROM p.leaf
),
cosines AS (
    SELECT p.product_id, s.product_id AS other, p.own * s.own AS apart, sum(p.weight * s.weight) AS similarity
    FROM profiles p JOIN profiles s USING (leaf, other)
    WHERE p.product_id != s.product_id
    GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, other)::INT AS rank_no,
    other AS substitute_id, coalesce(freq, 0) AS freq, similarity
FROM cosines LEFT JOIN pairs USING (product_id, other)
WHERE coalesce(pairs.freq, 0) * (SELECT n FROM total) <= apart
QUALIFY rank_no <= 3
