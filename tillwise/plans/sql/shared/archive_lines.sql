archive_members AS (
    SELECT DISTINCT *, list_sort(list_distinct(
        CASE
            WHEN NOT starts_with(itemsets, 'frozenset(') THEN string_split(itemsets, ', ')
            WHEN regexp_full_match(itemsets, 'frozenset\(\{(''[^'']*''|"[^"]*")(, (''[^'']*''|"[^"]*"))*\}\)')
                THEN list_transform(regexp_extract_all(itemsets, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2])
        END
    )) AS members
    FROM itemset_archive
),
archive_lines AS (
    SELECT *, CASE WHEN NOT list_contains(members, '') THEN members END AS items,
        coalesce(NOT list_contains(members, '') AND support > 0 AND support <= 1, false) AS usable
    FROM archive_members
),
listed AS (
    SELECT run_id, items, arg_min(support, line_no) AS support, min(line_no) AS line_no
    FROM archive_lines WHERE usable GROUP BY run_id, items
)
