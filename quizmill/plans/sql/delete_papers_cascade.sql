-- The papers and questions that remain after the requested deletions.
WITH gone AS (SELECT id AS paper_id FROM exam_papers INTERSECT SELECT paper_id FROM paper_deletions)
SELECT *
FROM (SELECT 'exam_papers' AS table_name, id, id AS paper_id FROM exam_papers
      UNION ALL SELECT 'questions', id, paper_id FROM questions) records
WHERE NOT EXISTS (SELECT 1 FROM gone WHERE gone.paper_id = records.paper_id)
