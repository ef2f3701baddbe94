$total,
-- The sets that meet limits(min_count, min_support, max_length), grown one token at a time.
grown AS (
    SELECT [token] AS items, list(order_id) AS holders
    FROM tokens, total, limits
    GROUP BY token, n, min_count, min_support
    HAVING count(*) >= greatest(min_count, min_support * n)
    UNION ALL
    SELECT list_append(g.items, t.token), list(t.order_id)
    FROM (SELECT items, unnest(holders) AS order_id FROM grown, limits WHERE len(items) IS DISTINCT FROM max_length) g
    JOIN tokens t ON t.order_id = g.order_id AND t.token > g.items[-1], total, limits
    GROUP BY g.items, t.token, n, min_count, min_support
    HAVING count(*) >= greatest(min_count, min_support * n)
),
sets AS (SELECT items, len(holders) AS freq, n, len(holders) / n AS support FROM grown, total)
