-- Rows and grade-level seats per stored budget year, NULL year first.
SELECT year,
       CAST(count(*) AS BIGINT) AS n,
       CAST(coalesce(sum(CASE WHEN grade IS NOT NULL AND NOT isnan(grade) THEN budgeted_enrollment END), 0) AS BIGINT)
           AS grade_budget
FROM budget_rows
GROUP BY year
ORDER BY year NULLS FIRST
