-- Latest survey answer of each 25-26 student against the 26-27 roster.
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
), latest AS (
    SELECT * FROM intent_responses WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC, response_id DESC) = 1
), judged AS (
    SELECT l.program_id, l.student_returning,
           coalesce((l.student_returning = 'Yes'
                     OR (l.student_returning = 'Maybe' AND l.school_attending IS NOT NULL AND l.school_attending <> 'TBD'))
                    AND m.grade + 1 < 13, false) AS forecast,
           l.student_id IN (SELECT student_number FROM roster_rows WHERE year = '26-27') AS back
    FROM latest l LEFT JOIN survey_labels m ON l.grade = m.label
    WHERE l.student_id IN (SELECT student_number FROM roster_rows WHERE year = '25-26')
)
SELECT program_id, student_returning, count(*) AS students,
       count(*) FILTER (forecast) AS forecast,
       count(*) FILTER (back) AS came_back,
       count(*) FILTER (forecast = back) AS correct
FROM judged GROUP BY program_id, student_returning
