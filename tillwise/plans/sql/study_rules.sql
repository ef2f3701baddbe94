WITH $leaf_rows, $study_rules
SELECT study, antecedents, consequents, $all_measures
FROM study_rules
