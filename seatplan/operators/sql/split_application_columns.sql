-- The columns of the application export that are not r_ prefixed.
SELECT application_id, student_id, applied_school, applying_grade, status, submitted_at, R_lottery_rank,
       cohort_r_, family_notes
FROM application_records
