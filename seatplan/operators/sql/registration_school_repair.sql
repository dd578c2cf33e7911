-- Registrations with unknown school names and the most similarly named program that serves their grade.
WITH lost AS (
    SELECT DISTINCT registration_id, school_name, grade FROM registration_records
    WHERE school_name IS NULL OR school_name NOT IN (SELECT full_name FROM school_programs)
), graded AS (
    SELECT *, lower(trim(regexp_replace(school_name, '\s+', ' ', 'g'))) AS name,
           CASE trim(regexp_replace(grade, '\s+', ' ', 'g')) WHEN 'TK' THEN -1 WHEN 'K' THEN 0 WHEN 'Kinder.' THEN 0 WHEN 'Kindergarten' THEN 0
                ELSE coalesce(TRY_CAST(regexp_extract(trim(grade), '^(\d+)(st|nd|rd|th) Grade$', 1) AS BIGINT), TRY_CAST(trunc(TRY_CAST(trim(grade) AS DOUBLE)) AS BIGINT)) END AS number
    FROM lost
), compared AS (
    SELECT g.registration_id, p.program_id, p.school, levenshtein(g.name, lower(p.full_name)) AS distance,
           coalesce(g.number BETWEEN p.grade_low AND p.grade_high, false) AS serves
    FROM graded g, school_programs p WHERE g.name <> ''
), nearest AS (
    SELECT * FROM compared QUALIFY row_number() OVER (PARTITION BY registration_id ORDER BY serves DESC, distance, program_id) = 1
)
SELECT l.registration_id, l.school_name, l.grade, n.program_id, n.school, n.distance
FROM lost l LEFT JOIN nearest n ON l.registration_id = n.registration_id
