WITH $leaf_rows, $study_sets
SELECT study, array_to_string(items, ', ') AS itemsets, freq, support FROM study_sets
