-- Registrations flagged when their registering school code is 506, 953 or 543.
SELECT *, CASE WHEN school_code_registering IN (506, 953, 543) THEN 'Yes' ELSE 'No' END
           AS transitioning_to_network_school
FROM registration_records
