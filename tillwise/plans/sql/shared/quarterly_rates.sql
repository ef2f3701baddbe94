$dated_leaf_rows,
quarters AS (
    SELECT 'leaf' AS granularity, leaf AS category, quarter_no, year_quarter, count(*) AS n
    FROM dated_leaf_rows GROUP BY ALL
    UNION ALL
    SELECT 'parent', parent, quarter_no, year_quarter, count(DISTINCT order_id)
    FROM dated_leaf_rows GROUP BY ALL
),
quarter_changes AS (
    SELECT q.*, q.n / e.n - 1 AS change
    FROM quarters q
    LEFT JOIN quarters e
        ON e.granularity = q.granularity AND e.category = q.category AND e.quarter_no = q.quarter_no - 1
),
quarterly_rates AS (
    SELECT granularity, category, count(*)::INT AS n_quarters,
        round(avg(change), 10) AS mean_change,
        round(coalesce(sum(change), 0) / count(*), 10) AS mean_change_zero_first,
        round(pow(arg_max(n, quarter_no) / arg_min(n, quarter_no),
                  1 / nullif(max(quarter_no) - min(quarter_no), 0)) - 1, 10) AS compound_rate
    FROM quarter_changes
    GROUP BY ALL
)
