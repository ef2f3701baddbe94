WITH $leaf_days,
periods AS (
    SELECT *, unnest(['month', 'day_of_week']) AS grain,
        unnest([strftime(order_day, '%m'), dayname(order_day)]) AS period
    FROM (SELECT *, avg(n_baskets) OVER (PARTITION BY leaf) AS per_day FROM leaf_days)
)
SELECT leaf, grain, period, count(*)::INT AS n_days, sum(n_baskets)::BIGINT AS n_baskets,
    avg(n_baskets) / per_day AS seasonal_index
FROM periods
GROUP BY leaf, grain, period, per_day
