-- Questions per pair of key and model answer.
SELECT correct_answer, ai_answer, count(*) AS questions,
       row_number() OVER (ORDER BY correct_answer, ai_answer)::INTEGER AS position
FROM questions
WHERE correct_answer IS NOT NULL AND ai_answer IS NOT NULL
GROUP BY correct_answer, ai_answer
