-- 26-27 roster groups and budget rows outside the grade span their school serves.
WITH roster_groups AS (
    SELECT school_name, grade_level, count(*) AS n
    FROM roster_rows WHERE year = '26-27' AND grade_level IS NOT NULL
    GROUP BY school_name, grade_level
), budget_groups AS (
    SELECT program_id, CAST(trunc(grade) AS BIGINT) AS grade, count(*) AS n, sum(budgeted_enrollment) AS seats
    FROM budget_rows WHERE year = '26-27' AND grade IS NOT NULL AND NOT isnan(grade)
    GROUP BY 1, 2
)
SELECT 'roster' AS source, p.school, p.program_id, r.grade_level AS grade, p.grade_low, p.grade_high,
       CAST(r.n AS BIGINT) AS rows, CAST(NULL AS BIGINT) AS seats
FROM roster_groups r JOIN school_programs p ON r.school_name = p.school
WHERE r.grade_level < p.grade_low OR r.grade_level > p.grade_high
UNION ALL
SELECT 'budget', p.school, p.program_id, b.grade, p.grade_low, p.grade_high, CAST(b.n AS BIGINT), CAST(b.seats AS BIGINT)
FROM budget_groups b JOIN school_programs p ON b.program_id = p.program_id
WHERE b.grade < p.grade_low OR b.grade > p.grade_high
