WITH baskets AS (
    SELECT payment, sum(amount_cents)::BIGINT AS cents, list(DISTINCT leaf) AS leaves
    FROM (SELECT DISTINCT * FROM order_lines)
    JOIN (SELECT DISTINCT order_id, payment FROM order_headers) USING (order_id)
    JOIN products USING (product_id)
    JOIN taxonomy USING (leaf)
    WHERE amount_cents > 0 AND payment IS NOT NULL
    GROUP BY order_id, payment
),
banded AS MATERIALIZED (
    SELECT payment, cents, n, band, unnest(leaves) AS leaf
    FROM (SELECT *, count(*) OVER () AS n, 20 * (rank() OVER (ORDER BY cents) - 1) // n AS band FROM baskets)
),
pairings AS (
    SELECT leaf, payment AS method, count(*) / sum(count(*)) OVER (PARTITION BY leaf) AS usual,
        sum(count(*)) OVER (PARTITION BY leaf) AS leaf_baskets
    FROM banded
    GROUP BY leaf, payment, n
    QUALIFY 100 * count(*) >= n
)
SELECT leaf, method AS payment, min(cents) AS low_cents, max(cents) AS high_cents, count(*) AS n_baskets,
    count_if(banded.payment = method) / count(*) AS confidence, confidence / usual AS lift
FROM pairings
JOIN banded USING (leaf)
JOIN range(20) firsts(first_band) ON first_band <= band
JOIN range(20) lasts(last_band) ON last_band >= band
GROUP BY leaf, method, usual, leaf_baskets, first_band, last_band
HAVING 10 * count(*) >= leaf_baskets
QUALIFY row_number() OVER (PARTITION BY leaf, method ORDER BY confidence DESC, n_baskets DESC, low_cents) = 1
