WITH $product_tokens, $pairs,
tested AS (SELECT count(*) * (count(*) - 1) / 2 AS m FROM singles, total WHERE freq >= greatest(5, 0.0005 * n)),
terms AS (
    SELECT a, b, freq,
        lgamma(freq_a + 1) + lgamma(freq_b + 1) + lgamma(n - freq_a + 1) + lgamma(n - freq_b + 1) - lgamma(n + 1)
        - lgamma(k + 1) - lgamma(freq_a - k + 1) - lgamma(freq_b - k + 1) - lgamma(n - freq_a - freq_b + k + 1) AS mass
    FROM (
        SELECT *, unnest(generate_series(freq, least(freq_a, freq_b))) AS k
        FROM pairs
        WHERE a < b AND least(freq_a, freq_b) >= greatest(5, 0.0005 * n)
    )
),
tails AS (
    SELECT a, b, freq, (peak + ln(sum(exp(mass - peak)))) / ln(10) AS log10_p
    FROM (SELECT *, max(mass) OVER (PARTITION BY a, b) AS peak FROM terms)
    GROUP BY a, b, freq, peak
)
SELECT a AS product_a, b AS product_b, freq, log10_p FROM tails, tested WHERE log10_p <= log10(0.05 / m)
