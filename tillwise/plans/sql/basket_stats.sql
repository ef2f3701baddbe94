WITH $leaf_rows
SELECT count(*) AS n_baskets, count(DISTINCT leaves) AS n_distinct, avg(len(leaves)) AS mean_leaves,
    avg(n_parents) AS mean_parents, max(len(leaves))::INT AS max_leaves
FROM (SELECT list_sort(list(leaf)) AS leaves, count(DISTINCT parent) AS n_parents FROM leaf_rows GROUP BY order_id)
