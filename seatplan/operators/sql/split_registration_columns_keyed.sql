-- The r_ columns with the application id first.
SELECT application_id, r_student_id AS student_id, r_status AS status, r_completed_at AS completed_at,
       r_grade AS grade, r_r_sibling_flag AS r_sibling_flag
FROM application_records
