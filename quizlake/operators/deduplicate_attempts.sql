-- One row per fully known attempt (smallest id); rows missing an attempt part are kept.
SELECT * FROM quiz_answers
WHERE usuario IS NULL OR question_id IS NULL OR nro_tentativa IS NULL
   OR id IN (SELECT min(id) FROM quiz_answers
             WHERE usuario IS NOT NULL AND question_id IS NOT NULL AND nro_tentativa IS NOT NULL
             GROUP BY usuario, question_id, nro_tentativa)
