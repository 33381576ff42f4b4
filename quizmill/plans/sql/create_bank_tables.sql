-- The questions that a copy of the bank holds: those without a paper or with a known one.
SELECT q.id, paper_id, academic_year, code, question_number, question_content, options,
       correct_answer, ai_answer, category, image_urls
FROM questions q LEFT JOIN exam_papers p ON p.id = q.paper_id
WHERE paper_id IS NULL OR p.id IS NOT NULL
