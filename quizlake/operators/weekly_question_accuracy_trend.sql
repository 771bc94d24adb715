-- Accuracy of each question per Monday-based week of answering.
WITH c AS (
  SELECT q.question_id, CAST(date_trunc('week', a.datahora) AS DATE) AS week, count(*) AS n,
         count(*) FILTER (WHERE a.alternativa_escolhida = q.alternativa_correta) AS k
  FROM quiz_answers a JOIN quiz_questions q ON a.question_id = q.question_id
  WHERE a.datahora IS NOT NULL
  GROUP BY 1, 2
)
SELECT question_id, week, CAST(n AS BIGINT) AS answers, CAST(k AS BIGINT) AS correct,
       CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 AS rate
FROM c
