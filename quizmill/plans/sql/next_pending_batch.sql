-- The ten unanswered questions of registered papers with the lowest ids.
SELECT q.id, question_number, question_content, options, image_urls, academic_year, code
FROM questions q JOIN exam_papers p ON p.id = q.paper_id
WHERE ai_answer IS NULL
ORDER BY q.id
LIMIT 10
