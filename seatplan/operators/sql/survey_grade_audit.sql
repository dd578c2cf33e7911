-- Survey grade texts with the grade they map to.
WITH survey_labels(label, grade) AS (
    -- Survey grade labels, matched exactly ("K" is taken as grade 1).
    VALUES
        ('TK', -1),
        ('K', 1),
        ('Kindergarten', 0),
        ('1st Grade', 1),
        ('2nd Grade', 2),
        ('3rd Grade', 3),
        ('4th Grade', 4),
        ('5th Grade', 5),
        ('6th Grade', 6),
        ('7th Grade', 7),
        ('8th Grade', 8),
        ('9th Grade', 9),
        ('10th Grade', 10),
        ('11th Grade', 11),
        ('12th Grade', 12)
)
SELECT i.grade, CAST(m.grade AS BIGINT) AS survey_grade, CAST(m.grade + 1 AS BIGINT) AS next_grade,
       coalesce(m.grade + 1 < 13, false) AS kept, CAST(count(*) AS BIGINT) AS responses
FROM intent_responses i LEFT JOIN survey_labels m ON i.grade = m.label
GROUP BY i.grade, m.grade
