WITH $archive_lines
SELECT run_id, line_no,
    CASE
        WHEN a.items IS NULL THEN 'bad_text'
        WHEN NOT usable THEN 'bad_support'
        WHEN listed.items IS NULL THEN 'repeat'
        ELSE 'ok'
    END AS outcome,
    a.items AS members, listed.support
FROM archive_lines a LEFT JOIN listed USING (run_id, line_no)
