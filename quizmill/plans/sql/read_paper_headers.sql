-- The year and code that each document names, beside those of its folder.
WITH named AS (
    SELECT path, nullif(regexp_extract(spaced, 'NĂM +([0-9]{4})', 1), '') AS stated_year,
           nullif(regexp_extract(spaced, '(?i)m[ãâ] +đề(?: +thi)?[-: ]*([0-9]{3})', 1), '') AS code,
           string_split(path, '/')[-3] AS folder_year, string_split(path, '/')[-2] AS folder_code
    FROM (SELECT path, regexp_replace(text, '[\t-\r\x{85}\p{Z}]', ' ', 'g') AS spaced
          FROM exam_documents WHERE path LIKE '%.md' AND text IS NOT NULL)
)
SELECT path, coalesce(stated_year, '2025') AS academic_year, stated_year IS NULL AS year_defaulted,
       code, folder_year, folder_code,
       (folder_year = academic_year AND folder_code = code) IS TRUE AS agrees
FROM named
