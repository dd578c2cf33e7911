-- 27-28 students per school and grade by cohort survival over the last three years.
WITH sizes AS (
    SELECT school_name, grade_level, year, count(DISTINCT student_number) AS n
    FROM roster_rows GROUP BY school_name, grade_level, year
), served AS (
    SELECT program_id, school, grade_low, CAST(unnest(range(grade_low, grade_high + 1)) AS BIGINT) AS grade FROM school_programs
), counted AS (
    SELECT s.*,
           coalesce((SELECT n FROM sizes WHERE school_name = s.school AND grade_level = s.grade AND year = '26-27'), 0) AS now_here,
           coalesce((SELECT n FROM sizes WHERE school_name = s.school AND grade_level = s.grade AND year = '25-26'), 0) AS before_here,
           coalesce((SELECT n FROM sizes WHERE school_name = s.school AND grade_level = s.grade - 1 AND year = '26-27'), 0) AS now_below,
           coalesce((SELECT n FROM sizes WHERE school_name = s.school AND grade_level = s.grade - 1 AND year = '25-26'), 0) AS before_below,
           coalesce((SELECT n FROM sizes WHERE school_name = s.school AND grade_level = s.grade - 1 AND year = '24-25'), 0) AS first_below
    FROM served s
), rated AS (
    SELECT *, CASE WHEN grade > grade_low THEN (before_here + now_here) / nullif(first_below + before_below, 0) END AS survival
    FROM counted
)
SELECT program_id, school, grade, now_here AS current_students, survival,
       CASE WHEN grade = grade_low THEN CAST(now_here AS DOUBLE) ELSE survival * now_below END AS forecast_students
FROM rated
