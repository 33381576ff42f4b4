-- Solved questions per difficulty label: the known labels from easy to hard, then the others.
SELECT difficulty_level, count(*) AS questions,
       row_number() OVER (
           ORDER BY list_position(['Dễ', 'Trung bình', 'Khó', 'Rất khó'], difficulty_level)
                    NULLS LAST, difficulty_level)::INTEGER AS position
FROM (SELECT coalesce(difficulty_level, 'Chưa phân loại') AS difficulty_level
      FROM questions WHERE ai_answer IS NOT NULL)
GROUP BY difficulty_level
