WITH $leaf_rows, $latest_changes,
states AS (
    SELECT order_id, leaf, unnest([false, true]) AS changed, unnest([b.status, coalesce(c.status, b.status)]) AS status
    FROM leaf_rows b LEFT JOIN latest_changes c USING (order_id)
),
tokens AS (
    SELECT DISTINCT {'changed': changed, 'id': states.order_id} AS order_id,
        unnest([leaf, 'STATUS_' || status]) AS token
    FROM states
    WHERE status IN ('refunded', 'line_refunded')
),
$token_sets,
counts AS (
    SELECT items, count(*) FILTER (NOT order_id.changed) AS freq_before,
        count(*) FILTER (order_id.changed) AS freq_after
    FROM token_sets GROUP BY items
),
rated AS (
    SELECT *,
        freq_before >= (SELECT greatest(1, 0.005 * count(DISTINCT order_id))
            FROM tokens WHERE NOT order_id.changed) AS was,
        freq_after >= (SELECT greatest(1, 0.005 * count(DISTINCT order_id))
            FROM tokens WHERE order_id.changed) AS stays
    FROM counts
)
SELECT array_to_string(items, ', ') AS itemsets, freq_before, freq_after,
    CASE WHEN NOT was THEN 'added' WHEN NOT stays THEN 'dropped' ELSE 'kept' END AS outcome
FROM rated
WHERE was OR stays
