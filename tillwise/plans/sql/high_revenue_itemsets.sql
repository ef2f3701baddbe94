WITH entries AS (
    SELECT order_id, product_id, sum(amount_cents) AS amount
    FROM (SELECT DISTINCT * FROM order_lines WHERE product_id IS NOT NULL AND amount_cents > 0)
    GROUP BY ALL
),
tokens AS (SELECT order_id, {'id': product_id, 'amount': amount} AS token FROM entries),
$token_sets,
earnings AS (
    SELECT list_transform(items, lambda item: item.id) AS product_ids, count(*) AS freq,
        sum(list_sum(list_transform(items, lambda item: item.amount)))::BIGINT AS revenue_cents
    FROM token_sets GROUP BY 1
)
SELECT *, revenue_cents / (SELECT sum(amount) FROM entries) AS revenue_share
FROM earnings
WHERE freq >= 3 AND revenue_cents * 1000 >= (SELECT sum(amount) FROM entries)
