WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, place, words[place] AS word,
        CASE WHEN place + 34 <= len(words) THEN array_to_string(words[place:place + 34], ' ') END AS phrase
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts)
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (
        SELECT *
        FROM (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS starts_repeat FROM words)
        QUALIFY NOT bool_or(starts_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
