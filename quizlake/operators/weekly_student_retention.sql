-- Weekly cohorts of students by first answer and their activity in later weeks.
WITH w AS (
  SELECT DISTINCT usuario, CAST(date_trunc('week', datahora) AS DATE) AS week
  FROM quiz_answers WHERE usuario IS NOT NULL AND datahora IS NOT NULL
), c AS (
  SELECT usuario, week, min(week) OVER (PARTITION BY usuario) AS cohort_week FROM w
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset,
       CAST(count(*) AS BIGINT) AS students
FROM c GROUP BY 1, 2
