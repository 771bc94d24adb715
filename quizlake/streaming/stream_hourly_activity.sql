-- Answers and distinct students per clock hour of answering.
SELECT date_trunc('hour', datahora) AS window_start,
       date_trunc('hour', datahora) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS answers, CAST(count(DISTINCT usuario) AS BIGINT) AS students
FROM quiz_answers WHERE datahora IS NOT NULL GROUP BY 1, 2
