$total,
singles AS (SELECT token, count(*) AS freq FROM tokens GROUP BY token),
-- Every pair of tokens that share a basket, in both directions.
pairs AS (
    SELECT p.*, x.freq AS freq_a, y.freq AS freq_b, n, p.freq * n / (x.freq * y.freq) AS lift
    FROM (
        SELECT l.token AS a, r.token AS b, count(*) AS freq
        FROM tokens l JOIN tokens r ON r.order_id = l.order_id AND r.token <> l.token
        GROUP BY ALL
    ) p
    JOIN singles x ON x.token = p.a
    JOIN singles y ON y.token = p.b, total
)
