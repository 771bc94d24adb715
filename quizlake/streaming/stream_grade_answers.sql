-- Every answer graded against the question table; never null.
SELECT a.id, a.question_id, a.usuario,
       coalesce(q.alternativa_correta IS NOT NULL AND q.alternativa_correta <> ''
                AND a.alternativa_escolhida = q.alternativa_correta, false) AS is_correct
FROM quiz_answers a LEFT JOIN quiz_questions q ON a.question_id = q.question_id
