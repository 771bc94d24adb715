-- Vote counts per question id and chosen option over all loaded answers.
SELECT question_id, alternativa_escolhida, CAST(count(*) AS BIGINT) AS votes
FROM quiz_answers GROUP BY 1, 2
