-- The forecast detail plus one total row per program.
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
), new AS (
    SELECT r.student_id,
           r.lname || ', ' || r.fname AS student_name,
           p.school,
           CASE r.grade WHEN 'TK' THEN '-1' WHEN 'K' THEN '0' ELSE r.grade END AS grade,
           'new' AS new_or_returning,
           p.program_id
    FROM registration_records r LEFT JOIN school_programs p ON r.school_name = p.full_name
), incoming AS (
    SELECT student_id, student_name, school, grade, new_or_returning, program_id,
           CAST(NULL AS BIGINT) AS response_id, CAST(NULL AS TIMESTAMPTZ) AS submitted_at
    FROM new
    UNION ALL
    SELECT student_id, student_name, school, CAST(grade AS VARCHAR), new_or_returning, program_id, response_id, submitted_at
    FROM resolved
), counts AS (
    SELECT program_id, grade,
           count(CASE WHEN new_or_returning = 'new' THEN 1 END) AS new,
           count(CASE WHEN new_or_returning = 'returning' THEN 1 END) AS "returning"
    FROM incoming GROUP BY program_id, grade
), seats AS (
    SELECT program_id, CAST(CAST(trunc(grade) AS BIGINT) AS VARCHAR) AS grade, sum(budgeted_enrollment) AS budgeted_enrollment
    FROM budget_rows WHERE year = '26-27' AND grade IS NOT NULL AND NOT isnan(grade)
    GROUP BY 1, 2
), detail AS (
    SELECT c.program_id, p.school, c.grade,
           CAST(c.new AS BIGINT) AS new, CAST(c."returning" AS BIGINT) AS "returning",
           CAST(c.new + c."returning" AS BIGINT) AS total_enrollment,
           CAST(s.budgeted_enrollment AS BIGINT) AS budgeted_enrollment
    FROM counts c
    LEFT JOIN seats s ON c.program_id = s.program_id AND c.grade = s.grade
    LEFT JOIN school_programs p ON c.program_id = p.program_id
)
SELECT * FROM detail
UNION ALL
SELECT program_id, min(school), 'total',
       CAST(coalesce(sum(new), 0) AS BIGINT), CAST(coalesce(sum("returning"), 0) AS BIGINT),
       CAST(coalesce(sum(total_enrollment), 0) AS BIGINT), CAST(coalesce(sum(budgeted_enrollment), 0) AS BIGINT)
FROM detail WHERE program_id IS NOT NULL
GROUP BY program_id
