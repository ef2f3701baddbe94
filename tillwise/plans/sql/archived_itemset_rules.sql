WITH $archive_lines,
splits AS MATERIALIZED (
    SELECT s.run_id, s.support, a.items AS lhs, s.support / a.support AS confidence,
        list_filter(s.items, lambda item: NOT list_contains(a.items, item)) AS rhs
    FROM listed s JOIN listed a ON a.run_id = s.run_id AND list_has_all(s.items, a.items)
)
SELECT s.run_id, array_to_string(lhs, ', ') AS antecedents, array_to_string(rhs, ', ') AS consequents,
    s.support, confidence, confidence / c.support AS lift
FROM splits s JOIN listed c ON c.run_id = s.run_id AND c.items = rhs
WHERE confidence >= 0.5
