WITH $leaf_rows
SELECT order_id, 'leaf' AS kind, parent || '_' || leaf AS token FROM leaf_rows
UNION SELECT order_id, 'parent', parent FROM leaf_rows
UNION SELECT order_id, 'payment', '支付方式_' || payment FROM leaf_rows WHERE payment IS NOT NULL
UNION SELECT order_id, 'status', 'STATUS_' || status FROM leaf_rows WHERE status IS NOT NULL
