-- Study sessions per student over the loaded answers: runs with no pause longer than 30 minutes.
WITH o AS (
  SELECT usuario, datahora, question_id,
         CASE WHEN lag(datahora) OVER (PARTITION BY usuario ORDER BY datahora) IS NULL
                OR datahora - lag(datahora) OVER (PARTITION BY usuario ORDER BY datahora) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM quiz_answers WHERE usuario IS NOT NULL AND datahora IS NOT NULL
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY usuario ORDER BY datahora
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT usuario, min(datahora) AS session_start, max(datahora) AS session_end,
       CAST(count(*) AS BIGINT) AS answers, CAST(count(DISTINCT question_id) AS BIGINT) AS questions
FROM s GROUP BY usuario, sid
