-- One row of totals over the 26-27 capacity report.
WITH counts AS (
    SELECT school_name, grade_level, count(*) AS student_count
    FROM roster_rows WHERE year = '26-27' GROUP BY school_name, grade_level
), grades AS (
    SELECT school AS school_name, CAST(trunc(grade) AS BIGINT) AS grade_level, budgeted_enrollment
    FROM budget_rows WHERE year = '26-27' AND grade IS NOT NULL AND NOT isnan(grade)
), report AS (
    SELECT coalesce(c.student_count, 0) AS student_count, g.budgeted_enrollment
    FROM grades g LEFT JOIN counts c
      ON g.school_name IS NOT DISTINCT FROM c.school_name AND g.grade_level = c.grade_level
)
SELECT '26-27' AS year,
       CAST(count(*) AS BIGINT) AS grade_rows,
       CAST(coalesce(sum(student_count), 0) AS BIGINT) AS students,
       CAST(coalesce(sum(budgeted_enrollment), 0) AS BIGINT) AS budgeted_seats
FROM report
