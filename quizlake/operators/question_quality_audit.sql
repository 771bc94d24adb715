-- Questions failing the grading and display checks, with the names of the failed checks.
WITH c AS (
  SELECT question_id,
         list_filter([
           CASE WHEN coalesce(alternativa_correta IN ('a', 'b', 'c', 'd'), false) THEN NULL ELSE 'correct_not_abcd' END,
           CASE WHEN question_text IS NULL OR question_text = '' OR alternativa_a IS NULL OR alternativa_a = ''
                  OR alternativa_b IS NULL OR alternativa_b = '' OR alternativa_c IS NULL OR alternativa_c = ''
                  OR alternativa_d IS NULL OR alternativa_d = '' THEN 'missing_text' END,
           CASE WHEN dificuldade IS NULL OR assunto IS NULL THEN 'missing_label' END
         ], lambda x: x IS NOT NULL) AS failed
  FROM quiz_questions
)
SELECT question_id, failed FROM c WHERE len(failed) > 0
