-- The 26-27 waitlist per program and grade, with offers for the open seats.
WITH waiting AS (
    SELECT a.application_id, a.student_id, p.program_id, p.school, a.R_lottery_rank, a.submitted_at,
           CASE a.applying_grade WHEN 'TK' THEN -1 WHEN 'K' THEN 0 ELSE CAST(a.applying_grade AS BIGINT) END AS grade
    FROM (SELECT * FROM application_records
          WHERE applying_grade IN ('TK', 'K', '1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12')) a
    JOIN school_programs p ON a.applied_school = p.full_name
    WHERE a.status = 'Waitlisted' AND a.cohort_r_ = '26-27'
), firsts AS (
    SELECT * FROM waiting
    QUALIFY row_number() OVER (PARTITION BY program_id, grade, student_id ORDER BY R_lottery_rank NULLS LAST, submitted_at, application_id) = 1
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY program_id, grade ORDER BY R_lottery_rank NULLS LAST, submitted_at, application_id) AS position
    FROM firsts
), seats AS (
    SELECT program_id, grade, sum(budgeted_enrollment) AS seats FROM budget_rows WHERE year = '26-27' GROUP BY program_id, grade
), taken AS (
    SELECT school_name, grade_level, count(*) AS n FROM roster_rows WHERE year = '26-27' GROUP BY school_name, grade_level
), free AS (
    SELECT w.*, CAST(greatest(coalesce(s.seats, 0) - coalesce(t.n, 0), 0) AS BIGINT) AS open_seats
    FROM placed w
    LEFT JOIN seats s ON w.program_id = s.program_id AND w.grade = s.grade
    LEFT JOIN taken t ON w.school = t.school_name AND w.grade = t.grade_level
)
SELECT application_id, student_id, program_id, school, CAST(grade AS BIGINT) AS grade, position, open_seats, position <= open_seats AS offered
FROM free
