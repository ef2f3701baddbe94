WITH $quarterly_rates
SELECT row_number() OVER (ORDER BY mean_change_zero_first DESC, category)::INT AS rank_no,
    category AS categories, mean_change_zero_first AS growth_rate
FROM quarterly_rates
WHERE granularity = 'leaf'
QUALIFY rank_no <= 5
