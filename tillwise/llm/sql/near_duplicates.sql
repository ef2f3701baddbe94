WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size
    FROM (
        SELECT DISTINCT row_no, array_to_string(words[first:first + 4], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS first FROM texts WHERE len(words) > 0)
    )
),
links AS MATERIALIZED (
    SELECT one.row_no AS source, other.row_no AS target
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT target, doc_id FROM reached JOIN links ON source = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts
JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
LEFT JOIN (SELECT DISTINCT row_no, size FROM shingles) USING (row_no)
