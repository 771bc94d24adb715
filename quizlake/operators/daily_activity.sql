-- Answers, distinct students and distinct questions per calendar day of answering.
SELECT CAST(datahora AS DATE) AS day, CAST(count(*) AS BIGINT) AS answers,
       CAST(count(DISTINCT usuario) AS BIGINT) AS students,
       CAST(count(DISTINCT question_id) AS BIGINT) AS questions
FROM quiz_answers WHERE datahora IS NOT NULL GROUP BY 1
