WITH headers AS (SELECT DISTINCT * FROM order_headers),
lines AS (SELECT DISTINCT * FROM order_lines)
SELECT 'header_repeats' AS check_name, count(*) AS n_checked, count(*) - count(DISTINCT order_id) AS n_failed
FROM order_headers
UNION ALL SELECT 'line_repeats', count(*), count(*) - count(DISTINCT (order_id, line_no)) FROM order_lines
UNION ALL SELECT 'no_date', count(*), count(*) - count(order_date) FROM headers
UNION ALL SELECT 'no_payment', count(*), count(*) - count(payment) FROM headers
UNION ALL SELECT 'no_status', count(*), count(*) - count(status) FROM headers
UNION ALL SELECT 'no_lines', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM lines)) FROM headers
UNION ALL SELECT 'no_header', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM headers)) FROM lines
UNION ALL SELECT 'no_product', count(*), count(*) - count(product_id) FROM lines
UNION ALL SELECT 'unknown_product', count(*), count(lines.product_id) - count(sku)
FROM lines LEFT JOIN products USING (product_id)
UNION ALL SELECT 'no_category', count(*), count(sku) - count(parent)
FROM lines LEFT JOIN products USING (product_id) LEFT JOIN taxonomy USING (leaf)
UNION ALL SELECT 'bad_quantity', count(*), count(*) FILTER (coalesce(quantity, 0) < 1) FROM lines
