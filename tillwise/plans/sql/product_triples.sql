WITH RECURSIVE limits(min_count, min_support, max_length) AS (VALUES (3, 0.0002, 3)),
$product_tokens, $frequent_sets
SELECT t.items[1] AS product_a, t.items[2] AS product_b, t.items[3] AS product_c, t.freq, t.support,
    t.freq / max(s.freq) AS all_confidence
FROM (SELECT *, unnest(items) AS member FROM sets WHERE len(items) = 3) t
JOIN sets s ON s.items = [t.member]
GROUP BY t.items, t.freq, t.support
