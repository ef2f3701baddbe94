WITH $quarterly_rates
SELECT * FROM quarterly_rates
