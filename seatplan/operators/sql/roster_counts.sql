-- Roster rows per exact school and grade of 26-27.
SELECT school_name, grade_level, '26-27' AS year, CAST(count(*) AS BIGINT) AS student_count
FROM roster_rows
WHERE year = '26-27'
GROUP BY school_name, grade_level
