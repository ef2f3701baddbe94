-- Every set of one to three tokens of every basket.
token_sets AS (
    SELECT order_id, [token] AS items FROM tokens
    UNION ALL
    SELECT a.order_id, [a.token, b.token]
    FROM tokens a JOIN tokens b ON b.order_id = a.order_id AND b.token > a.token
    UNION ALL
    SELECT a.order_id, [a.token, b.token, c.token]
    FROM tokens a
    JOIN tokens b ON b.order_id = a.order_id AND b.token > a.token
    JOIN tokens c ON c.order_id = b.order_id AND c.token > b.token
)
