-- Capacity report of every tagged budget year, skipping gaps.
WITH counts AS (
    SELECT year, school_name, grade_level, count(*) AS student_count
    FROM roster_rows
    WHERE year IS NOT NULL AND grade_level IS NOT NULL
    GROUP BY year, school_name, grade_level
), grades AS (
    SELECT year, school AS school_name, CAST(trunc(grade) AS BIGINT) AS grade_level, budgeted_enrollment, program_id
    FROM budget_rows
    WHERE year IS NOT NULL AND grade IS NOT NULL AND NOT isnan(grade) AND budgeted_enrollment IS NOT NULL
)
SELECT g.school_name,
       g.grade_level,
       CAST(coalesce(c.student_count, 0) AS BIGINT) AS student_count,
       g.budgeted_enrollment,
       CAST(g.budgeted_enrollment - coalesce(c.student_count, 0) AS BIGINT) AS seats_remaining,
       round_even(CAST(coalesce(c.student_count, 0) AS DOUBLE) / nullif(g.budgeted_enrollment, 0) * 1000, 0) / 1000
           AS percent_of_seats_filled,
       g.year,
       g.program_id
FROM grades g
LEFT JOIN counts c
  ON g.year = c.year AND g.school_name IS NOT DISTINCT FROM c.school_name AND g.grade_level = c.grade_level
