-- Attempts stored more than once and how their copies differ.
SELECT usuario, question_id, nro_tentativa, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT alternativa_escolhida) AS BIGINT) AS distinct_choices,
       CAST(count(DISTINCT datahora) AS BIGINT) AS distinct_times,
       min(id) AS first_id, max(id) AS last_id
FROM quiz_answers
WHERE usuario IS NOT NULL AND question_id IS NOT NULL AND nro_tentativa IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
