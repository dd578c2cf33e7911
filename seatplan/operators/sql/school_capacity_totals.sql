-- Per-school roll-up of the 26-27 capacity report beside the school-total seats.
WITH counts AS (
    SELECT school_name, grade_level, count(*) AS student_count
    FROM roster_rows WHERE year = '26-27' GROUP BY school_name, grade_level
), grades AS (
    SELECT school AS school_name, CAST(trunc(grade) AS BIGINT) AS grade_level, budgeted_enrollment, program_id
    FROM budget_rows WHERE year = '26-27' AND grade IS NOT NULL AND NOT isnan(grade)
), report AS (
    SELECT g.school_name, g.program_id, g.budgeted_enrollment, coalesce(c.student_count, 0) AS student_count
    FROM grades g LEFT JOIN counts c
      ON g.school_name IS NOT DISTINCT FROM c.school_name AND g.grade_level = c.grade_level
), per_school AS (
    SELECT school_name, program_id, count(*) AS grade_rows, sum(student_count) AS student_count,
           sum(budgeted_enrollment) AS budgeted_enrollment,
           sum(budgeted_enrollment - student_count) AS seats_remaining
    FROM report GROUP BY school_name, program_id
), totals AS (
    SELECT program_id, sum(budgeted_enrollment) AS total_row_seats
    FROM budget_rows WHERE year = '26-27' AND (grade IS NULL OR isnan(grade))
    GROUP BY program_id
)
SELECT p.school_name, p.program_id, '26-27' AS year,
       CAST(p.grade_rows AS BIGINT) AS grade_rows,
       CAST(p.student_count AS BIGINT) AS student_count,
       CAST(p.budgeted_enrollment AS BIGINT) AS budgeted_enrollment,
       CAST(p.seats_remaining AS BIGINT) AS seats_remaining,
       round_even(CAST(p.student_count AS DOUBLE) / nullif(p.budgeted_enrollment, 0) * 1000, 0) / 1000
           AS percent_of_seats_filled,
       CAST(t.total_row_seats AS BIGINT) AS total_row_seats
FROM per_school p LEFT JOIN totals t ON p.program_id = t.program_id
