WITH $leaf_rows,
tagged AS (SELECT order_id, leaf, '支付方式_' || payment AS tag FROM leaf_rows),
$attribute_rules
SELECT * FROM rules WHERE support >= 0.01 AND confidence >= 0.2
