-- Per load day: rows loaded, rows more than a day late, and the worst delay in seconds.
WITH d AS (
  SELECT CAST(criado_em AS DATE) AS load_day,
         (epoch_us(criado_em) - epoch_us(datahora)) / 1000000.0 AS delay
  FROM quiz_answers
)
SELECT load_day, CAST(count(*) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE delay > 86400) AS BIGINT) AS late_rows,
       CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM d GROUP BY load_day
