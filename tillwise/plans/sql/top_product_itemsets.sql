WITH RECURSIVE $product_tokens,
pair_counts AS (
    SELECT count(*) AS freq
    FROM tokens a JOIN tokens b ON b.order_id = a.order_id AND b.token > a.token
    GROUP BY a.token, b.token
),
-- No listed set is rarer than the 200th pair, and a set of eight has over 200 subsets ahead of it.
limits(min_count, min_support, max_length) AS (
    SELECT greatest(2, (SELECT freq FROM pair_counts ORDER BY freq DESC LIMIT 1 OFFSET 199)), 0, 7
),
$frequent_sets
SELECT row_number() OVER (ORDER BY freq DESC, len(items), items)::INT AS rank_no, items AS product_ids, freq, support
FROM sets
WHERE len(items) > 1
QUALIFY rank_no <= 200
