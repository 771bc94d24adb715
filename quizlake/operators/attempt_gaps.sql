-- Seconds between each answer and the previous attempt of the same student at the same question.
SELECT id, question_id, usuario, nro_tentativa, datahora,
       lag(datahora) OVER w AS tempo_inicio,
       CAST(epoch(datahora) - epoch(lag(datahora) OVER w) AS BIGINT) AS segundos_resposta
FROM quiz_answers
WINDOW w AS (PARTITION BY question_id, usuario ORDER BY nro_tentativa ASC NULLS LAST, id)
