-- Each application with the student's first registration within 60 days.
SELECT a.application_id, a.student_id, a.submitted_at, r.registration_id, r.registered_at
FROM (SELECT DISTINCT application_id, student_id, submitted_at FROM application_records) a
LEFT JOIN (SELECT DISTINCT registration_id, student_id, registered_at FROM registration_records) r
    ON a.student_id = r.student_id AND r.registered_at BETWEEN a.submitted_at AND a.submitted_at + INTERVAL 1440 HOUR
QUALIFY row_number() OVER (PARTITION BY a.application_id ORDER BY r.registered_at NULLS LAST, r.registration_id) = 1
