WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM documents
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines
), spread AS (
    SELECT content, content != '' AND count(DISTINCT [source]) >= 5 AS boilerplate
    FROM trimmed GROUP BY content
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (boilerplate) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT boilerplate), '') AS rest
    FROM trimmed JOIN spread USING (content) GROUP BY doc_id
)
SELECT documents.* REPLACE (rest AS text),
       coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
