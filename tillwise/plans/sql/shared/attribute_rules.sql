-- Rules from one or two leaves to the tag of a basket, from tagged rows (order_id, leaf, tag).
tokens AS (SELECT order_id, leaf AS token FROM tagged),
$set_counts,
tags AS (SELECT *, count(*) OVER (PARTITION BY tag) AS tag_freq FROM (SELECT DISTINCT order_id, tag FROM tagged)),
rules AS (
    SELECT array_to_string(items, ', ') AS antecedents, tag AS consequents, count(*) AS freq, count(*) / n AS support,
        count(*) / sets.freq AS confidence, count(*) * n / (sets.freq * tag_freq) AS lift
    FROM token_sets JOIN tags USING (order_id) JOIN sets USING (items)
    WHERE len(items) <= 2 AND tag IS NOT NULL
    GROUP BY items, tag, n, sets.freq, tag_freq
)
