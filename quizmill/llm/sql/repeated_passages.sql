-- What is left of each document without the bytes of every 200-byte string that starts twice.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS bytes
    FROM documents
), windows AS (
    SELECT row_no, unnest(list_transform(
        range(octet_length(bytes) - 199),
        lambda start: {'start': start, 'content': bytes[start + 1 : start + 200]}
    ), recursive := true)
    FROM texts
), repeated AS (
    SELECT row_no, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), gaps AS (
    -- The stretch before each repeated string, and before the end, that no earlier one covers.
    SELECT row_no, start AS stop, is_end,
           lag(start + 200) OVER (PARTITION BY row_no ORDER BY start) AS covered
    FROM (SELECT *, false AS is_end FROM repeated
          UNION ALL SELECT row_no, octet_length(bytes), true FROM texts)
    QUALIFY covered IS NULL OR covered < stop
), kept AS (
    SELECT doc_id, octet_length(bytes) AS n_bytes, count(*) FILTER (NOT is_end) AS n_spans,
           unhex(string_agg(hex(bytes[coalesce(covered, 0) + 1 : stop]), '' ORDER BY stop)) AS rest
    FROM texts JOIN gaps USING (row_no) GROUP BY row_no, doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(rest) AS n_removed, n_spans,
       sha256(rest) AS kept_sha256
FROM kept
