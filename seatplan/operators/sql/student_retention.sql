-- Students of each 25-26 school and grade by where the 26-27 roster has them.
WITH groups AS (
    SELECT DISTINCT school_name, grade_level, student_number FROM roster_rows WHERE year = '25-26'
), classed AS (
    SELECT g.*,
           CASE WHEN EXISTS (SELECT 1 FROM roster_rows r WHERE r.year = '26-27' AND r.student_number = g.student_number
                             AND r.school_name = g.school_name) THEN 'stayed'
                WHEN EXISTS (SELECT 1 FROM roster_rows r JOIN school_programs p ON r.school_name = p.school
                             WHERE r.year = '26-27' AND r.student_number = g.student_number) THEN 'moved'
                WHEN EXISTS (SELECT 1 FROM roster_rows r WHERE r.year = '26-27' AND r.student_number = g.student_number) THEN 'unplaced'
                ELSE 'left' END AS class
    FROM groups g
)
SELECT school_name, grade_level, count(*) AS students,
       count(*) FILTER (class = 'stayed') AS stayed,
       count(*) FILTER (class = 'moved') AS moved,
       count(*) FILTER (class = 'unplaced') AS unplaced,
       count(*) FILTER (class = 'left') AS left_network,
       count(*) FILTER (class = 'stayed') / count(*) AS retention
FROM classed GROUP BY school_name, grade_level
