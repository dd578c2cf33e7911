-- Students with more than one completed registration id.
SELECT student_id,
       CAST(count(DISTINCT registration_id) AS BIGINT) AS registrations,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT school_name) AS BIGINT) AS schools,
       min(registered_at) AS first_registered_at,
       max(registered_at) AS last_registered_at
FROM registration_records
WHERE student_id IS NOT NULL
GROUP BY student_id
HAVING count(DISTINCT registration_id) > 1
