-- Per question: students, solvers and the exact mean attempt number of the first solve.
WITH j AS (
  SELECT a.question_id, a.usuario,
         min(a.nro_tentativa) FILTER (WHERE a.alternativa_escolhida = q.alternativa_correta) AS solve
  FROM quiz_answers a JOIN quiz_questions q ON a.question_id = q.question_id
  WHERE a.usuario IS NOT NULL
  GROUP BY a.question_id, a.usuario
), c AS (
  SELECT question_id, count(*) AS students, count(solve) AS solvers, sum(solve) AS s
  FROM j GROUP BY question_id
)
SELECT question_id, CAST(students AS BIGINT) AS students, CAST(solvers AS BIGINT) AS solvers,
       CASE WHEN solvers = 0 THEN NULL
            ELSE CAST((200 * s + solvers) // (2 * solvers) AS DOUBLE) / 100 END AS mean_solve_attempt
FROM c
