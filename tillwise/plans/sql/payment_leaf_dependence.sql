WITH $leaf_rows,
paid AS (SELECT * FROM leaf_rows WHERE payment IS NOT NULL),
leaves AS (SELECT leaf, count(*) AS freq FROM paid GROUP BY leaf),
methods AS (SELECT payment, count(DISTINCT order_id) AS used FROM paid GROUP BY payment),
cells AS (
    SELECT leaf, payment, freq, used, n, count(order_id) AS seen, freq * used / n AS expected
    FROM leaves JOIN methods ON true
    JOIN (SELECT count(DISTINCT order_id) AS n FROM paid) ON true
    LEFT JOIN paid USING (leaf, payment)
    GROUP BY leaf, payment, freq, used, n
)
SELECT leaf, freq,
    sum(pow(seen - expected, 2) * (1 / expected + if(freq = n, 0, 1 / (used - expected)))) AS chi_square,
    sqrt(chi_square / n) AS cramers_v, first(payment ORDER BY seen DESC, payment) AS top_payment
FROM cells
GROUP BY leaf, freq, n
