WITH texts AS MATERIALIZED (
    SELECT doc_id, source, row_number() OVER () AS row_no, string_split(text, chr(10)) AS lines FROM documents
),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (SELECT row_no, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts)
),
boilerplate AS (
    SELECT trimmed FROM (SELECT DISTINCT trimmed, source FROM lines WHERE trimmed != '')
    GROUP BY trimmed HAVING count(*) >= 10
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS kept_text
    FROM lines ANTI JOIN boilerplate USING (trimmed)
    GROUP BY row_no
)
SELECT doc_id, coalesce(len(lines), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_removed,
    CASE WHEN lines IS NOT NULL THEN coalesce(kept_text, '') END AS text
FROM texts LEFT JOIN kept USING (row_no)
