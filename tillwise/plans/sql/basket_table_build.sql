WITH $leaf_rows
SELECT order_id, coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS year_month, payment, status,
    list_sort(list(leaf)) AS leaves, list_sort(list(DISTINCT parent)) AS parents
FROM leaf_rows
GROUP BY ALL
