WITH $archive_lines,
subsets AS (
    SELECT s.run_id, s.items, s.support, r.support AS subset_support
    FROM (SELECT *, unnest(items) AS dropped FROM listed WHERE len(items) > 1) s
    LEFT JOIN listed r ON r.run_id = s.run_id AND r.items = list_filter(s.items, lambda item: item <> dropped)
),
runs AS (
    SELECT run_id,
        (SELECT count(*) FROM listed l WHERE l.run_id = a.run_id) AS n_sets,
        (SELECT count(DISTINCT items) FROM subsets s
            WHERE s.run_id = a.run_id AND subset_support IS NULL) AS n_unclosed,
        (SELECT count(DISTINCT items) FROM subsets s
            WHERE s.run_id = a.run_id AND support - subset_support > 2e-6) AS n_excess
    FROM (SELECT DISTINCT run_id FROM itemset_archive) a
)
SELECT *, n_sets > 0 AND n_unclosed = 0 AND n_excess = 0 AS sound FROM runs
