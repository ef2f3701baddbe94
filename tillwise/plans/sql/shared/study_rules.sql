$study_sets,
study_rules AS (
    (
        WITH sets AS (FROM study_sets WHERE study = 'category_study'), $rules
        SELECT 'category_study' AS study, * FROM rules WHERE confidence >= 0.5 AND NOT $sets_a_leaf_against_its_parent
    ) UNION ALL (
        WITH sets AS (FROM study_sets WHERE study = 'payment_study'), $rules
        SELECT 'payment_study', * FROM rules WHERE confidence >= 0.2
    ) UNION ALL (
        WITH sets AS (FROM study_sets WHERE study = 'refund_study'), $rules
        SELECT 'refund_study', * FROM rules WHERE confidence >= 0.51
    )
)
