-- Every solved question with its labels and grade.
SELECT id, question_number, coalesce(difficulty_level, 'Chưa phân loại') AS difficulty_level,
       coalesce(category, 'Chưa phân loại') AS category, correct_answer, ai_answer,
       question_content, answer_explanation, prompt,
       if(ai_answer = correct_answer, 'Đúng', 'Sai') AS is_correct_str
FROM questions
WHERE ai_answer IS NOT NULL
