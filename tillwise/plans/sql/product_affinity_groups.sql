WITH RECURSIVE $product_tokens, $pairs,
links AS (SELECT a, b FROM pairs WHERE freq >= greatest(3, 0.0001 * n) AND freq * n >= 3 * freq_a * freq_b),
reach AS (
    SELECT a AS product_id, a AS origin FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reach JOIN links ON a = product_id WHERE b > origin
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY product_id
