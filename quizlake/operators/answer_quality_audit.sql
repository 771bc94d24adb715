-- Answer rows per data-quality issue (a row can count under several issues).
WITH f AS (
  SELECT a.*,
         (a.question_id IS NOT NULL AND a.question_id NOT IN (SELECT question_id FROM quiz_questions)) AS orphan,
         count(*) OVER (PARTITION BY a.usuario, a.question_id, a.nro_tentativa) AS copies
  FROM quiz_answers a
), i AS (
  SELECT 'null_field' AS issue, count(*) FILTER (WHERE question_id IS NULL OR alternativa_escolhida IS NULL
           OR datahora IS NULL OR usuario IS NULL OR nro_tentativa IS NULL) AS n FROM f
  UNION ALL SELECT 'orphan', count(*) FILTER (WHERE orphan) FROM f
  UNION ALL SELECT 'choice_not_abcd', count(*) FILTER (WHERE alternativa_escolhida NOT IN ('a', 'b', 'c', 'd')) FROM f
  UNION ALL SELECT 'repeated_attempt', count(*) FILTER (WHERE usuario IS NOT NULL AND question_id IS NOT NULL
           AND nro_tentativa IS NOT NULL AND copies > 1) FROM f
  UNION ALL SELECT 'bad_attempt', count(*) FILTER (WHERE nro_tentativa < 1) FROM f
)
SELECT issue, CAST(n AS BIGINT) AS rows FROM i WHERE n > 0
