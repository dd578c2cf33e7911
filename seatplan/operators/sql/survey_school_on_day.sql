-- The roster row in force when each survey answer came in.
WITH answers AS (
    SELECT DISTINCT response_id, student_id, submitted_at, program_id FROM intent_responses
), latest AS (
    SELECT a.response_id, r.school_name, r.grade_level, r.changed_at
    FROM answers a JOIN roster_rows r ON r.student_number = a.student_id AND r.changed_at <= a.submitted_at
    QUALIFY row_number() OVER (PARTITION BY a.response_id
        ORDER BY r.changed_at DESC, r.year DESC NULLS LAST, r.grade_level DESC NULLS LAST, r.school_name DESC NULLS LAST) = 1
)
SELECT a.response_id, a.student_id, a.submitted_at, l.school_name AS school_then, l.grade_level AS grade_then, l.changed_at,
       p.school AS named_school, l.school_name = p.school AS same_school
FROM answers a
LEFT JOIN latest l ON a.response_id = l.response_id
LEFT JOIN school_programs p ON a.program_id = p.program_id
