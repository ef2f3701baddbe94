WITH $leaf_rows,
tagged AS (SELECT order_id, leaf, 'STATUS_' || status AS tag FROM leaf_rows WHERE status IN ('refunded', 'line_refunded')),
$attribute_rules
SELECT * FROM rules WHERE support >= 0.005 AND confidence >= 0.51
