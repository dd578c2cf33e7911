-- Capacity report of 26-27 counting distinct students.
WITH counts AS (
    SELECT school_name, grade_level, count(DISTINCT student_number) AS student_count
    FROM roster_rows
    WHERE year = '26-27'
    GROUP BY school_name, grade_level
), grades AS (
    SELECT school AS school_name, CAST(trunc(grade) AS BIGINT) AS grade_level, budgeted_enrollment, program_id
    FROM budget_rows
    WHERE year = '26-27' AND grade IS NOT NULL AND NOT isnan(grade)
)
SELECT g.school_name,
       g.grade_level,
       CAST(coalesce(c.student_count, 0) AS BIGINT) AS student_count,
       g.budgeted_enrollment,
       CAST(g.budgeted_enrollment - coalesce(c.student_count, 0) AS BIGINT) AS seats_remaining,
       round_even(CAST(coalesce(c.student_count, 0) AS DOUBLE) / nullif(g.budgeted_enrollment, 0) * 1000, 0) / 1000
           AS percent_of_seats_filled,
       '26-27' AS year,
       g.program_id
FROM grades g
LEFT JOIN counts c ON g.school_name IS NOT DISTINCT FROM c.school_name AND g.grade_level = c.grade_level
ORDER BY g.school_name, g.grade_level
