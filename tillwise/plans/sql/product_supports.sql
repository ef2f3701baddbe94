WITH $product_tokens, $total,
ranked AS (
    SELECT token, count(*) AS freq, row_number() OVER (ORDER BY count(*) DESC, token) AS rank_no
    FROM tokens GROUP BY token
),
completed AS (
    SELECT rank_no, count(*) AS baskets
    FROM (SELECT max(rank_no) AS rank_no FROM tokens JOIN ranked USING (token) GROUP BY order_id)
    GROUP BY rank_no
)
SELECT token AS product_id, freq, freq / n AS support, rank_no,
    sum(coalesce(baskets, 0)) OVER (ORDER BY rank_no) / n AS served_share
FROM ranked LEFT JOIN completed USING (rank_no), total
