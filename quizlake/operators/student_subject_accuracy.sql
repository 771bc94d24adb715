-- Each student's accuracy per stored subject label.
WITH c AS (
  SELECT a.usuario, q.assunto, count(*) AS n,
         count(*) FILTER (WHERE a.alternativa_escolhida = q.alternativa_correta) AS k
  FROM quiz_answers a JOIN quiz_questions q ON a.question_id = q.question_id
  WHERE a.usuario IS NOT NULL
  GROUP BY a.usuario, q.assunto
)
SELECT usuario, assunto, CAST(n AS BIGINT) AS total_respostas, CAST(k AS BIGINT) AS acertos,
       CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 AS taxa_acerto
FROM c
