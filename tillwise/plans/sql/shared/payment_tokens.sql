tokens AS (
    SELECT order_id, leaf AS token FROM leaf_rows
    UNION
    SELECT order_id, '支付方式_' || payment FROM leaf_rows WHERE payment IS NOT NULL
)
