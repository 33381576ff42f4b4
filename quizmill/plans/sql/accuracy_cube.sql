-- Accuracy by year, category and difficulty, with every subtotal.
SELECT *, 100 * correct / solved AS accuracy, 100 * correct / nullif(keyed, 0) AS keyed_accuracy
FROM (SELECT academic_year, category, difficulty_level, count(*) AS solved,
             count(correct_answer) AS keyed, count(*) FILTER (ai_answer = correct_answer) AS correct
      FROM (SELECT * REPLACE (coalesce(difficulty_level, 'Chưa phân loại') AS difficulty_level)
            FROM questions WHERE ai_answer IS NOT NULL) q
      JOIN exam_papers p ON p.id = q.paper_id
      GROUP BY CUBE (academic_year, category, difficulty_level))
WHERE solved > 0
