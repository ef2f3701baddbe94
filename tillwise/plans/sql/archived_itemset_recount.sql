WITH $archive_lines, $leaf_rows, $category_tokens, $total,
archived AS (
    SELECT items, count(DISTINCT run_id) AS n_runs, max(support) AS archived_max
    FROM archive_lines WHERE usable AND study = 'category' GROUP BY items
),
baskets AS (
    SELECT held, count(*) AS copies
    FROM (SELECT list_sort(list(token)) AS held FROM tokens GROUP BY order_id)
    GROUP BY held
)
SELECT array_to_string(items, ', ') AS itemsets, n_runs, archived_max, coalesce(sum(copies), 0)::BIGINT AS freq,
    coalesce(sum(copies), 0) / (SELECT nullif(n, 0) FROM total) AS support
FROM archived LEFT JOIN baskets ON list_has_all(held, items)
GROUP BY items, n_runs, archived_max
