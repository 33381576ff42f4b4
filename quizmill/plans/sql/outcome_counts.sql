-- The numbers of right and of wrong model answers.
SELECT if(ai_answer = correct_answer, 'Đúng', 'Sai') AS is_correct_str, count(*) AS questions
FROM questions
WHERE ai_answer IS NOT NULL
GROUP BY 1
