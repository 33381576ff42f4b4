-- Solved questions per category, and their share of all.
SELECT coalesce(category, 'Chưa phân loại') AS category, count(*) AS questions,
       count(*) / (SELECT count(ai_answer) FROM questions) AS share
FROM questions
WHERE ai_answer IS NOT NULL
GROUP BY 1
