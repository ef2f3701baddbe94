WITH $receipts,
baskets AS (
    SELECT DISTINCT receipt_no, payment, leaf
    FROM (SELECT receipt_no, payment, unnest(skus) AS sku FROM receipts WHERE outcome = 'loaded')
    JOIN products USING (sku)
    JOIN taxonomy USING (leaf)
    WHERE payment IS NOT NULL
)
SELECT leaf, payment, count(*) AS freq, count(*) / (SELECT count(DISTINCT receipt_no) FROM baskets) AS support
FROM baskets
GROUP BY leaf, payment
