-- Per roster year: rows, students, NULL grades, NULL or unknown schools, repeats.
WITH d AS (
    SELECT year, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM roster_rows)
    GROUP BY year
)
SELECT r.year,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT r.student_number) AS BIGINT) AS students,
       CAST(count(*) FILTER (WHERE r.grade_level IS NULL) AS BIGINT) AS null_grade,
       CAST(count(*) FILTER (WHERE r.school_name IS NULL) AS BIGINT) AS null_school,
       CAST(count(*) FILTER (WHERE r.school_name IS NOT NULL
                                AND r.school_name NOT IN (SELECT school FROM school_programs)) AS BIGINT) AS unknown_school,
       CAST(count(*) - any_value(d.distinct_rows) AS BIGINT) AS repeated_rows
FROM roster_rows r JOIN d ON r.year IS NOT DISTINCT FROM d.year
GROUP BY r.year
