-- The papers of each source, from one row per code, question marker and option line on its pages.
WITH pages AS (
    SELECT DISTINCT source_id, page_no,
           regexp_replace(coalesce(text, ''), '[\t\v\f\x{85}\p{Z}]', ' ', 'g') AS text
    FROM source_pages
), found AS (
    -- Doubled line ends let an option line begin where a marker has just ended.
    SELECT source_id, page_no, text, regexp_extract_all(
        regexp_replace(chr(10) || text, '[\r\n]', chr(10) || chr(10), 'g'),
        '(?i:m[ãâ]\s+đề(?:\s+thi)?[-:\s]*[0-9]{3}|câu\s+[0-9]+[:.\s])|\n[A-D]\.'
    ) AS finds
    FROM pages
), finds AS (
    SELECT *, if(lower(find[1]) = 'm', find[-3:], NULL) AS code
    FROM (SELECT source_id, page_no, text, unnest(finds) AS find,
                 generate_subscripts(finds, 1) AS place FROM found)
), marked AS (
    SELECT *, code IS NOT NULL AND code IS DISTINCT FROM lag(code IGNORE NULLS) OVER w AS starts
    FROM finds WINDOW w AS (PARTITION BY source_id ORDER BY page_no, place)
), papers AS (
    SELECT source_id, paper_no, max(code) AS code, min(page_no) AS start_page,
           max(regexp_extract(text, 'NĂM\s+([0-9]{4})', 1)) FILTER (starts) AS stated_year,
           max(place > 1) FILTER (starts) AS starts_midway,
           count(*) FILTER (lower(find[1]) = 'c') AS questions
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY source_id ORDER BY page_no, place) paper_no
          FROM marked)
    WHERE paper_no > 0 GROUP BY source_id, paper_no
), followed AS (
    SELECT *, lead(start_page) OVER w AS next_page, lead(starts_midway, 1, false) OVER w AS shared
    FROM papers WINDOW w AS (PARTITION BY source_id ORDER BY paper_no)
)
SELECT source_id, paper_no::INTEGER AS paper_no,
       coalesce(nullif(stated_year, ''), '2025') AS academic_year, code, start_page,
       if(shared, next_page,
          (SELECT max(page_no) FROM pages
           WHERE source_id = f.source_id AND coalesce(page_no < f.next_page, true))) AS end_page,
       shared AS shares_page, questions
FROM followed f
