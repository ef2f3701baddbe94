documents AS (
    SELECT DISTINCT message_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM receipt_feed
),
fields AS (
    SELECT message_id, received_at, json_type(body) AS kind,
        CASE WHEN json_type(body, '/receipt_no') = 'VARCHAR' THEN nullif(body ->> '/receipt_no', '') END AS receipt_no,
        CASE WHEN regexp_full_match(body ->> '/order_date', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN try_strptime(body ->> '/order_date', '%Y-%m-%dT%H:%M:%S') END AS order_date,
        CASE WHEN json_type(body, '/payment') = 'VARCHAR' THEN body ->> '/payment' END AS payment,
        CASE WHEN json_type(body, '/lines') = 'ARRAY' THEN list_transform(
            json_extract(body, '$$.lines[*]'),
            lambda entry: CASE WHEN json_type(entry, '/sku') = 'VARCHAR' THEN entry ->> '/sku' END
        ) END AS skus
    FROM documents
),
checked AS (
    SELECT *, CASE
        WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN receipt_no IS NULL THEN 'no_receipt'
        WHEN order_date IS NULL THEN 'bad_date'
        WHEN coalesce(len(skus), 0) = 0 THEN 'no_lines'
    END AS rejection
    FROM fields
),
receipts AS (
    SELECT *, coalesce(rejection, if(row_number() OVER newest_first = 1, 'loaded', 'superseded')) AS outcome
    FROM checked
    WINDOW newest_first AS (PARTITION BY receipt_no, rejection ORDER BY received_at DESC, message_id DESC)
)
