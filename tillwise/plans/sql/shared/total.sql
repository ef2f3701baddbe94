total AS (SELECT count(DISTINCT order_id) AS n FROM tokens)
