-- Stored budget with untagged rows tagged 25-26 and NaN grades made NULL.
SELECT CASE WHEN isnan(grade) THEN NULL ELSE grade END AS grade,
       budgeted_enrollment, school, program_id, coalesce(year, '25-26') AS year
FROM budget_rows
