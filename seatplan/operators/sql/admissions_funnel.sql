-- Distinct applicants per school and cohort, and where they registered.
WITH applicants AS (
    SELECT applied_school, cohort_r_, student_id,
           bool_or(coalesce(status = 'Accepted', false)) AS accepted,
           bool_or(coalesce(r_status = 'Completed', false)) AS completed
    FROM application_records GROUP BY applied_school, cohort_r_, student_id
), classed AS (
    SELECT a.*,
           CASE WHEN EXISTS (SELECT 1 FROM registration_records r WHERE r.student_id = a.student_id AND r.school_name = a.applied_school) THEN 'here'
                WHEN EXISTS (SELECT 1 FROM registration_records r JOIN school_programs p ON r.school_name = p.full_name
                             WHERE r.student_id = a.student_id) THEN 'elsewhere'
                WHEN EXISTS (SELECT 1 FROM registration_records r WHERE r.student_id = a.student_id) THEN 'unclear' END AS class
    FROM applicants a
)
SELECT applied_school, cohort_r_, count(*) AS applicants,
       count(*) FILTER (accepted) AS accepted,
       count(*) FILTER (completed) AS completed,
       count(*) FILTER (class = 'here') AS registered_here,
       count(*) FILTER (class = 'elsewhere') AS registered_elsewhere,
       count(*) FILTER (class = 'unclear') AS registered_unclear
FROM classed GROUP BY applied_school, cohort_r_
