SELECT h.order_id, h.order_date, count(DISTINCT l.line_no) AS n_lines,
    list_sort(list_distinct(list(l.product_id))) AS product_ids
FROM order_headers h
JOIN order_lines l ON l.order_id = h.order_id
    AND l.received_at BETWEEN h.received_at - INTERVAL 24 HOURS AND h.received_at + INTERVAL 24 HOURS
GROUP BY ALL
