WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), item_terms AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY ALL
), lengths AS (
    SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY ALL
), norms AS (
    SELECT doc_id, 50 + (50 * n * count(*) OVER ()) // sum(n) OVER () AS m FROM lengths
), weights AS (
    SELECT term, CAST(floor(1000 * ln(
        (2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM counts GROUP BY term
), scores AS (
    SELECT item_id, doc_id,
           CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m))) AS BIGINT) AS score
    FROM item_terms JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
