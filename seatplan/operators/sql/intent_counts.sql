-- Answer split over (response, roster row) pairs, largest first.
SELECT i.student_returning, CAST(count(*) AS BIGINT) AS count
FROM intent_responses i JOIN roster_rows s ON s.student_number = i.student_id
WHERE i.student_returning IS NOT NULL
GROUP BY i.student_returning
ORDER BY count DESC
