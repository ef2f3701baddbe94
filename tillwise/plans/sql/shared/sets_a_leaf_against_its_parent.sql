EXISTS (
    SELECT 1 FROM taxonomy
    WHERE list_contains(lhs, parent) AND list_contains(rhs, parent || '_' || leaf)
        OR list_contains(rhs, parent) AND list_contains(lhs, parent || '_' || leaf)
)
