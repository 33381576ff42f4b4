-- The headline numbers of the evaluation.
SELECT *, printf('%.1f%%', accuracy) AS accuracy_text
FROM (SELECT *, if(solved = 0, 0, correct / solved * 100) AS accuracy
      FROM (SELECT count(*) AS solved,
                   count(*) FILTER (category = 'Đại số') AS algebra,
                   count(*) FILTER (category = 'Hình học') AS geometry,
                   count(*) FILTER (ai_answer = correct_answer) AS correct
            FROM questions WHERE ai_answer IS NOT NULL))
