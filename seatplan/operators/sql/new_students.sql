-- Completed registrations as new students.
WITH new AS (
    SELECT r.student_id,
           r.lname || ', ' || r.fname AS student_name,
           p.school,
           CASE r.grade WHEN 'TK' THEN '-1' WHEN 'K' THEN '0' ELSE r.grade END AS grade,
           'new' AS new_or_returning,
           p.program_id
    FROM registration_records r LEFT JOIN school_programs p ON r.school_name = p.full_name
)
SELECT * FROM new
