WITH RECURSIVE limits(min_count, min_support, max_length) AS (VALUES (5, 0.001, 3)),
lineages AS (
    SELECT product_id, ['sku:' || sku, 'leaf:' || leaf, 'parent:' || parent] AS lineage
    FROM products JOIN taxonomy USING (leaf)
),
tokens AS (
    SELECT DISTINCT order_id, unnest(lineage) AS token
    FROM order_lines JOIN lineages USING (product_id)
    WHERE order_id IN (SELECT order_id FROM order_headers)
),
$frequent_sets,
kin AS (
    SELECT unnest([list_sort(lineage[1:2]), list_sort(lineage[2:3]), list_sort([lineage[1], lineage[3]])]) AS two
    FROM lineages
),
related AS (
    SELECT items FROM (SELECT items, unnest([items[1:2], items[2:3], [items[1], items[3]]]) AS two FROM sets)
    SEMI JOIN kin USING (two)
)
SELECT array_to_string(items, ', ') AS itemsets, freq, support
FROM sets ANTI JOIN related USING (items)
WHERE len(items) > 1
    AND freq >= n * CASE WHEN items[-1] LIKE 'sku:%' THEN 0.001 WHEN items[1] LIKE 'leaf:%' THEN 0.005 ELSE 0.02 END
