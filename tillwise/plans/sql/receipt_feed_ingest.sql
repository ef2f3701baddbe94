WITH $receipts,
sizes AS (
    SELECT message_id, order_date, count(*)::INT AS n_lines,
        count(*) FILTER (sku IN (SELECT sku FROM products))::INT AS n_known
    FROM (SELECT message_id, order_date, unnest(skus) AS sku FROM receipts WHERE outcome = 'loaded')
    GROUP BY ALL
)
SELECT message_id, outcome, receipt_no, sizes.order_date, n_lines, n_known
FROM receipts LEFT JOIN sizes USING (message_id)
