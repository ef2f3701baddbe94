tokens AS (SELECT DISTINCT order_id, product_id AS token FROM order_lines WHERE product_id IS NOT NULL)
