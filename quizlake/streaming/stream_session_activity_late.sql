-- Study sessions without answers that come more than 24 hours after younger ones, in load order.
WITH a AS (
  SELECT *, max(datahora) OVER (ORDER BY criado_em, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM quiz_answers
), t AS (
  SELECT * FROM a WHERE usuario IS NOT NULL AND datahora IS NOT NULL AND (seen IS NULL OR datahora >= seen - INTERVAL 24 HOUR)
), o AS (
  SELECT usuario, datahora, question_id,
         CASE WHEN datahora - lag(datahora) OVER (PARTITION BY usuario ORDER BY datahora) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM t
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY usuario ORDER BY datahora RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o
)
SELECT usuario, min(datahora) AS session_start, max(datahora) AS session_end, count(*) AS answers, count(DISTINCT question_id) AS questions
FROM s GROUP BY usuario, sid
