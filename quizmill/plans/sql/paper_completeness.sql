-- Each paper's stored questions against the numbers from 1 to its declared total.
WITH declared AS (
    SELECT id AS paper_id, greatest(coalesce(total_questions, 50), 0) AS expected FROM exam_papers
), gaps AS (
    SELECT paper_id, count(*) AS missing, min(number)::INTEGER AS first_missing
    FROM (SELECT paper_id, unnest(generate_series(1, expected)) AS number FROM declared
          EXCEPT SELECT paper_id, question_number FROM questions)
    GROUP BY paper_id
), held AS (
    SELECT paper_id, expected, count(id) AS stored,
           count(id) FILTER ((question_number BETWEEN 1 AND expected) IS NOT TRUE) AS stray,
           count(id) FILTER (correct_answer IS NULL) AS without_key
    FROM declared LEFT JOIN questions USING (paper_id)
    GROUP BY paper_id, expected
)
SELECT paper_id, expected, stored, coalesce(gaps.missing, 0) AS missing, first_missing, stray,
       without_key, first_missing IS NULL AND stray = 0 AS complete
FROM held LEFT JOIN gaps USING (paper_id)
