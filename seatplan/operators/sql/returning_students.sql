-- Rostered respondents returning next year, once per matching roster row.
WITH survey_labels(label, grade) AS (
    -- Survey grade labels, matched exactly ("K" is taken as grade 1).
    VALUES
        ('TK', -1),
        ('K', 1),
        ('Kindergarten', 0),
        ('1st Grade', 1),
        ('2nd Grade', 2),
        ('3rd Grade', 3),
        ('4th Grade', 4),
        ('5th Grade', 5),
        ('6th Grade', 6),
        ('7th Grade', 7),
        ('8th Grade', 8),
        ('9th Grade', 9),
        ('10th Grade', 10),
        ('11th Grade', 11),
        ('12th Grade', 12)
), matched AS (
    SELECT i.* FROM intent_responses i JOIN roster_rows s ON s.student_number = i.student_id
), resolved AS (
    SELECT r.response_id, r.student_id, r.student_name,
           CAST(m.grade + 1 AS BIGINT) AS grade,
           coalesce(d.program_id, r.program_id) AS program_id,
           coalesce(d.school, p.school) AS school,
           'returning' AS new_or_returning,
           r.submitted_at
    FROM matched r
    JOIN survey_labels m ON r.grade = m.label
    LEFT JOIN school_programs p ON r.program_id = p.program_id
    LEFT JOIN school_programs d ON r.school_attending = d.destination_label
    WHERE (r.student_returning = 'Yes'
           OR (r.student_returning = 'Maybe' AND r.school_attending IS NOT NULL AND r.school_attending <> 'TBD'))
      AND m.grade + 1 < 13
)
SELECT * FROM resolved
