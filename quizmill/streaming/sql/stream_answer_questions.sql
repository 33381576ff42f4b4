-- The bank once all documents are in, with the longest option as the answer to every open wording.
-- Texts are split by putting the noncharacter U+FFFF ahead of each marker or label.
WITH documents AS (
    SELECT p.id AS paper_id, modified_at, path, string_split(regexp_replace(
        regexp_replace(text, '\r\n?', chr(10), 'g'),
        '(?i)câu[\t-\r\x{85}\p{Z}]+[0-9]+[:.\t-\r\x{85}\p{Z}]', chr(65535) || '\0', 'g'
    ), chr(65535))[2:] AS blocks
    FROM exam_documents JOIN exam_papers p ON [academic_year, code] = string_split(path, '/')[-3:-2]
    WHERE path LIKE '%.md'
), blocks AS (
    SELECT *, try_cast(regexp_extract(block, '[0-9]+') AS INTEGER) AS question_number,
           regexp_extract(block, '(?s)[\t-\r\x{85}\p{Z}](A\..*)', 1) AS tail
    FROM (SELECT * EXCLUDE (blocks), unnest(blocks) AS block,
                 generate_subscripts(blocks, 1) AS block_no FROM documents)
), newest AS (
    SELECT paper_id, question_number, tail, regexp_replace(
        block[:length(block) - length(tail)],
        '^Câu[\t-\r\x{85}\p{Z}]+[0-9]+[:.\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    ) AS content
    FROM blocks WHERE question_number IS NOT NULL AND strlen(content) <= 65535
    QUALIFY row_number() OVER (
        PARTITION BY paper_id, question_number ORDER BY modified_at DESC, path DESC, block_no) = 1
), delivered AS (
    SELECT paper_id, question_number, content, (
        SELECT list({'label': label, 'text': text} ORDER BY label) FROM (
            SELECT part[1] AS label, regexp_replace(
                arg_max(part[3:], place), '(?s)^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]*(\n\n.*)?$',
                '', 'g') AS text
            FROM unnest(string_split(regexp_replace(tail, '[A-D]\.', chr(65535) || '\0', 'g'),
                                     chr(65535))[2:]) WITH ORDINALITY AS parts (part, place)
            GROUP BY label)
    ) AS options
    FROM newest
), stored AS (
    SELECT id, paper_id, question_number, question_content AS content, ai_answer, answer_explanation,
           id = min(id) OVER (PARTITION BY paper_id, question_number) AS is_first, (
               SELECT list({'label': key, 'text': value ->> '$'} ORDER BY key)
               FROM json_each(if(try(json_type(q.options)) = 'OBJECT', q.options, '{}'))
               HAVING bool_and(type = 'VARCHAR')
           ) AS options
    FROM questions q WHERE paper_id IN (SELECT id FROM exam_papers)
), bank AS (
    SELECT coalesce(d.paper_id, s.paper_id) AS paper_id, s.id AS stored_id,
           coalesce(d.question_number, s.question_number) AS question_number,
           coalesce(d.content, s.content) AS question_content, ai_answer, answer_explanation,
           ai_answer IS NOT NULL AND (d.content IS NULL OR
               d.content = s.content AND d.options IS NOT DISTINCT FROM s.options) AS kept,
           list_min([(-length(o.text), o.label) FOR o IN if(d.content IS NULL, s.options, d.options)
                     IF o.label IN ('A', 'B', 'C', 'D')])[2] AS guess
    FROM delivered d FULL JOIN stored s
        ON s.is_first AND d.paper_id = s.paper_id AND d.question_number = s.question_number
)
SELECT paper_id, question_number, stored_id,
       CASE WHEN kept THEN 'kept' WHEN guess IS NULL THEN 'failed' ELSE 'asked' END AS outcome,
       question_content, if(kept, ai_answer, guess) AS ai_answer,
       CASE WHEN kept THEN answer_explanation
            WHEN guess IS NOT NULL THEN sha256(question_content) END AS answer_explanation
FROM bank
