WITH $quarterly_rates
SELECT category AS leaf, year_quarter, n AS n_baskets, change AS quarter_change
FROM quarter_changes
WHERE granularity = 'leaf'
