WITH $dated_leaf_rows,
tokens AS (SELECT order_id, leaf AS token FROM dated_leaf_rows),
$pairs,
sizes AS (SELECT quarter_no, count(DISTINCT order_id) AS size FROM dated_leaf_rows GROUP BY ALL),
by_quarter AS (
    SELECT p.a, p.b, p.freq / p.freq_a AS overall, x.quarter_no, size, count(*) AS fired, count(y.leaf) AS hits
    FROM pairs p
    JOIN dated_leaf_rows x ON x.leaf = p.a
    JOIN sizes ON sizes.quarter_no = x.quarter_no
    LEFT JOIN dated_leaf_rows y ON y.order_id = x.order_id AND y.leaf = p.b
    WHERE p.freq >= 0.01 * p.n AND p.freq >= 0.2 * p.freq_a
    GROUP BY ALL
)
SELECT a AS antecedent, b AS consequent, overall AS confidence, count(*)::INT AS n_quarters,
    count(*) FILTER (hits >= 0.01 * size AND hits >= 0.2 * fired)::INT AS n_held,
    min(hits / fired) AS min_confidence, max(hits / fired) AS max_confidence
FROM by_quarter
GROUP BY ALL
