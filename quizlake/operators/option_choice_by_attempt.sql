-- Mix of chosen options on first attempts and on retries, per question.
WITH v AS (
  SELECT a.question_id, CASE WHEN a.nro_tentativa = 1 THEN 'first' ELSE 'retry' END AS attempt_group,
         a.alternativa_escolhida, q.alternativa_correta, count(*) AS votes
  FROM quiz_answers a JOIN quiz_questions q ON a.question_id = q.question_id
  WHERE a.nro_tentativa >= 1
  GROUP BY ALL
), s AS (
  SELECT *, sum(votes) OVER (PARTITION BY question_id, attempt_group) AS d FROM v
)
SELECT question_id, attempt_group, alternativa_escolhida, CAST(votes AS BIGINT) AS votes,
       CAST((20000 * votes + d) // (2 * d) AS DOUBLE) / 100 AS share,
       coalesce(alternativa_escolhida = alternativa_correta, false) AS is_correct
FROM s
