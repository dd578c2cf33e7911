-- Program and school each respondent will attend.
SELECT r.response_id, r.student_id,
       coalesce(d.program_id, r.program_id) AS program_id,
       coalesce(d.school, p.school) AS school
FROM intent_responses r
LEFT JOIN school_programs p ON r.program_id = p.program_id
LEFT JOIN school_programs d ON r.school_attending = d.destination_label
