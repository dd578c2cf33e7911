-- Each student's most recent survey answer (latest submission, then highest response id).
SELECT *
FROM intent_responses
WHERE student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC, response_id DESC) = 1
