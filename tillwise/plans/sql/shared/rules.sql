-- Every split of each of the sets into two non-empty sides.
rules AS (
    SELECT s.items, s.lhs, c.items AS rhs, s.freq, s.n, s.support, a.freq AS lhs_freq, c.freq AS rhs_freq,
        array_to_string(s.lhs, ', ') AS antecedents, array_to_string(c.items, ', ') AS consequents,
        s.freq / a.freq AS confidence, s.freq * s.n / (a.freq * c.freq) AS lift
    FROM (
        SELECT *, list_filter(items, lambda item, place: (choice >> (place - 1)) & 1 = 1) AS lhs
        FROM (SELECT *, unnest(range(1, (1 << len(items)) - 1)) AS choice FROM sets)
    ) s
    JOIN sets a ON a.items = s.lhs
    JOIN sets c ON c.items = list_filter(s.items, lambda item: NOT list_contains(s.lhs, item))
)
