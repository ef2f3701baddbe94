WITH RECURSIVE limits(min_count, min_support, max_length) AS (VALUES (5, 0.002, 4)),
$leaf_rows,
tokens AS (SELECT order_id, leaf AS token FROM leaf_rows),
$frequent_sets, $rules,
to_one AS (
    SELECT lhs, rhs[1] AS consequent, freq, confidence FROM rules WHERE len(rhs) = 1
    UNION ALL
    SELECT [], items[1], freq, support FROM sets WHERE len(items) = 1
)
SELECT array_to_string(r.lhs, ', ') AS antecedents, r.consequent, r.freq, r.confidence,
    max(s.confidence) AS best_simpler
FROM to_one r
JOIN to_one s ON s.consequent = r.consequent AND len(s.lhs) < len(r.lhs) AND list_has_all(r.lhs, s.lhs)
GROUP BY r.lhs, r.consequent, r.freq, r.confidence
HAVING r.confidence > max(s.confidence)
