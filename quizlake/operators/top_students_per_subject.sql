-- The ten most accurate students of each subject among those with at least 20 answers in it.
WITH c AS (
  SELECT a.usuario, q.assunto, count(*) AS n,
         count(*) FILTER (WHERE a.alternativa_escolhida = q.alternativa_correta) AS k
  FROM quiz_answers a JOIN quiz_questions q ON a.question_id = q.question_id
  WHERE a.usuario IS NOT NULL AND q.assunto IS NOT NULL
  GROUP BY a.usuario, q.assunto
  HAVING count(*) >= 20
), r AS (
  SELECT *, row_number() OVER (PARTITION BY assunto
                               ORDER BY CAST(k AS DOUBLE) / n DESC, n DESC, lower(usuario), usuario) AS rk
  FROM c
)
SELECT assunto, CAST(rk AS BIGINT) AS rank, usuario, CAST(n AS BIGINT) AS total_respostas,
       CAST(k AS BIGINT) AS acertos, CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 AS taxa_acerto
FROM r WHERE rk <= 10
