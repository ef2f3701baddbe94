WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
words AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS words
    FROM texts
),
uses AS MATERIALIZED (
    SELECT side, id, row_no, n, term, count(*) AS tf
    FROM (SELECT side, id, row_no, len(words) AS n, unnest(words) AS term FROM words)
    GROUP BY ALL
),
corpus AS (SELECT count(DISTINCT row_no) AS n_documents, sum(tf)::BIGINT AS n_terms FROM uses WHERE side = 'document'),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM uses, corpus WHERE side = 'document' GROUP BY term, n_documents
),
scores AS (
    SELECT item_id, id AS doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * n_documents) // n_terms))))::BIGINT
            AS score
    FROM uses
    JOIN (SELECT DISTINCT id AS item_id, term FROM uses WHERE side = 'item') USING (term)
    JOIN weights USING (term), corpus
    WHERE side = 'document'
    GROUP BY item_id, id, row_no
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
