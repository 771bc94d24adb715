-- Question ids referenced by answers but absent from the question table.
SELECT a.question_id, CAST(count(*) AS BIGINT) AS answers,
       CAST(count(DISTINCT a.usuario) AS BIGINT) AS students,
       min(a.datahora) AS first_answer, max(a.datahora) AS last_answer
FROM quiz_answers a
WHERE a.question_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM quiz_questions q WHERE q.question_id = a.question_id)
GROUP BY a.question_id
