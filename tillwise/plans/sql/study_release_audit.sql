WITH $leaf_rows, $study_sets, $order_periods,
wanted AS (
    SELECT leaf, unnest(['alone', 'with_parent', 'in_payment', 'refunded', 'whole', 'in_part']) AS role,
        unnest(['category', 'category', 'payment', 'refund', 'refund', 'refund']) || '_study' AS study,
        list_sort(unnest([
            [parent || '_' || leaf], [parent, parent || '_' || leaf], [leaf],
            [leaf], [leaf, 'STATUS_refunded'], [leaf, 'STATUS_line_refunded']
        ])) AS items
    FROM taxonomy
),
supports AS (SELECT leaf, map(list(role), list(support)) AS s FROM wanted JOIN study_sets USING (study, items) GROUP BY ALL),
checks AS (
    SELECT 'quarter_sum' AS check_name, period AS subject, count(*)::DOUBLE AS expected, count(*)::DOUBLE AS found
    FROM order_periods WHERE grain = 'year_quarter' GROUP BY period
    UNION ALL SELECT 'weekday_sum', 'all', count(*), count(*) FROM order_periods WHERE grain = 'day_of_week'
    UNION ALL SELECT 'leaf_with_parent', leaf, s['alone'], s['with_parent'] FROM supports WHERE s['alone'] > 0
    UNION ALL SELECT 'leaf_in_payment', leaf, s['alone'], s['in_payment'] FROM supports WHERE s['alone'] > 0
    UNION ALL SELECT 'status_split', leaf, s['refunded'], s['whole'] + s['in_part'] AS summed FROM supports WHERE summed > 0
)
SELECT *, coalesce(abs(expected - found) <= 0.000002, false) AS passed FROM checks
