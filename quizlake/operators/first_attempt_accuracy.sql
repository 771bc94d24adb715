-- Share of correct first attempts per question.
WITH c AS (
  SELECT q.question_id, count(*) AS n,
         count(*) FILTER (WHERE a.alternativa_escolhida = q.alternativa_correta) AS k
  FROM quiz_answers a JOIN quiz_questions q ON a.question_id = q.question_id
  WHERE a.nro_tentativa = 1
  GROUP BY q.question_id
)
SELECT question_id, CAST(n AS BIGINT) AS first_attempts, CAST(k AS BIGINT) AS correct,
       CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 AS rate
FROM c
