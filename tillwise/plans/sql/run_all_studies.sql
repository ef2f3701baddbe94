WITH $quarterly_rates, $order_periods, $study_rules,
prefixes(study, prefix) AS (
    VALUES ('category_study', 'category'), ('payment_study', 'payment_and_category'),
        ('refund_study', 'refund_analysis')
),
grains(grain, name) AS (
    VALUES ('year_month', 'monthly_trend'), ('year_quarter', 'quarterly_stats'), ('day_of_week', 'weekly_density')
)
SELECT prefix || '_frequent_itemsets.csv' AS result_file, study, count(items) AS n_records
FROM prefixes LEFT JOIN study_sets USING (study) GROUP BY ALL
UNION ALL
SELECT prefix || '_association_rules.csv', study, count(items)
FROM prefixes LEFT JOIN study_rules USING (study) GROUP BY ALL
UNION ALL
SELECT 'seasonal/' || name || '.csv', 'seasonal_study', count(DISTINCT period)
FROM grains LEFT JOIN order_periods USING (grain) GROUP BY name
UNION ALL
SELECT 'category/top_categories.json', 'growth_study', least(5, count(*))
FROM quarterly_rates WHERE granularity = 'leaf'
