-- Accuracy per stored (subject, difficulty) label pair over answers to existing questions.
WITH j AS (
  SELECT q.assunto, q.dificuldade, q.question_id,
         (a.alternativa_escolhida = q.alternativa_correta) AS ok
  FROM quiz_answers a JOIN quiz_questions q ON a.question_id = q.question_id
), c AS (
  SELECT assunto, dificuldade, count(DISTINCT question_id) AS qs, count(*) AS n,
         count(*) FILTER (WHERE ok) AS k
  FROM j GROUP BY assunto, dificuldade
)
SELECT assunto, dificuldade, CAST(qs AS BIGINT) AS questions, CAST(n AS BIGINT) AS total_respostas,
       CAST(k AS BIGINT) AS acertos, CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 AS taxa_acerto
FROM c
