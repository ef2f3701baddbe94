-- The tokens of the category study, from leaf_rows.
tokens AS (
    SELECT order_id, parent AS token FROM leaf_rows
    UNION
    SELECT order_id, parent || '_' || leaf FROM leaf_rows
)
