-- Accuracy per paper, ranked within the year from hardest to easiest.
WITH counts AS (
    SELECT p.id AS paper_id, academic_year, code, count(q.id) AS stored, count(ai_answer) AS solved,
           count(*) FILTER (ai_answer = correct_answer) AS correct
    FROM exam_papers p LEFT JOIN questions q ON q.paper_id = p.id
    GROUP BY p.id, academic_year, code
), scores AS (
    SELECT *, if(solved = 0, 0, 100 * correct / solved) AS accuracy FROM counts
)
SELECT *, CASE WHEN solved > 0 THEN
              rank() OVER (PARTITION BY academic_year, solved > 0 ORDER BY accuracy)
          END::INTEGER AS rank_in_year
FROM scores
