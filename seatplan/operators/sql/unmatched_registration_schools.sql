-- Registration school names matching no program.
SELECT school_name, CAST(count(*) AS BIGINT) AS registrations, CAST(count(DISTINCT student_id) AS BIGINT) AS students
FROM registration_records r
WHERE NOT EXISTS (SELECT 1 FROM school_programs p WHERE p.full_name = r.school_name)
GROUP BY school_name
