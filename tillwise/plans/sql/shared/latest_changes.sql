latest_changes AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS n_changes
    FROM (SELECT DISTINCT * FROM status_changes WHERE status IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
