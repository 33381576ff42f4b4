-- Precision, recall, F1 and over-use of each answer letter.
WITH graded AS (
    SELECT * FROM questions WHERE correct_answer IS NOT NULL AND ai_answer IS NOT NULL
), counts AS (
    SELECT letter,
           (SELECT count(*) FROM graded WHERE correct_answer = letter) AS as_key,
           (SELECT count(*) FROM graded WHERE ai_answer = letter) AS as_answer,
           (SELECT count(*) FROM graded WHERE correct_answer = letter AND ai_answer = letter) AS hits
    FROM (VALUES ('A'), ('B'), ('C'), ('D')) letters(letter)
)
SELECT *, hits / nullif(as_answer, 0) AS answer_precision, hits / nullif(as_key, 0) AS answer_recall,
       2 * hits / nullif(as_key + as_answer, 0) AS f1, as_answer / nullif(as_key, 0) AS bias
FROM counts
