$token_sets,
$total,
sets AS (SELECT items, count(*) AS freq, n, count(*) / n AS support FROM token_sets, total GROUP BY items, n)
