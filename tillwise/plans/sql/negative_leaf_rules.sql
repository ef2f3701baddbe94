WITH $leaf_rows,
tokens AS (SELECT order_id, leaf AS token FROM leaf_rows),
$pairs,
common AS (SELECT * FROM singles, total WHERE freq >= 0.02 * n),
couples AS (
    SELECT x.token AS antecedent, y.token AS avoided, coalesce(p.freq, 0) AS freq, x.freq AS own, y.freq AS other, x.n
    FROM common x JOIN common y ON x.token <> y.token
    LEFT JOIN pairs p ON p.a = x.token AND p.b = y.token
)
SELECT antecedent, avoided, freq, own * other / n AS expected, freq * n / (own * other) AS lift,
    1 - freq / own AS absent_confidence
FROM couples
WHERE 2 * freq * n <= own * other
