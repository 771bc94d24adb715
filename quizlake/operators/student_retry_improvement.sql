-- Per student, accuracy on first attempts against accuracy on retries.
WITH j AS (
  SELECT a.usuario, a.nro_tentativa AS t,
         coalesce(a.alternativa_escolhida = q.alternativa_correta, false) AS ok
  FROM quiz_answers a JOIN quiz_questions q ON a.question_id = q.question_id
  WHERE a.usuario IS NOT NULL AND a.nro_tentativa IS NOT NULL
), c AS (
  SELECT usuario,
         count(*) FILTER (WHERE t = 1) AS fa, count(*) FILTER (WHERE t = 1 AND ok) AS fc,
         count(*) FILTER (WHERE t > 1) AS ra, count(*) FILTER (WHERE t > 1 AND ok) AS rc
  FROM j GROUP BY usuario
)
SELECT usuario, CAST(fa AS BIGINT) AS first_attempts, CAST(fc AS BIGINT) AS first_correct,
       CASE WHEN fa = 0 THEN NULL ELSE CAST((20000 * fc + fa) // (2 * fa) AS DOUBLE) / 100 END AS first_rate,
       CAST(ra AS BIGINT) AS retries, CAST(rc AS BIGINT) AS retry_correct,
       CASE WHEN ra = 0 THEN NULL ELSE CAST((20000 * rc + ra) // (2 * ra) AS DOUBLE) / 100 END AS retry_rate
FROM c
