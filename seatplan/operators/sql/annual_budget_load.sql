-- Budget table after loading 26-27: older rows backfilled, 26-27 replaced by the extract.
WITH budget_labels(label, grade) AS (
    -- Budget-tab grade labels, matched after trimming.
    VALUES
        ('TK', -1),
        ('K', 0),
        ('Kinder.', 0),
        ('Kindergarten', 0),
        ('1', 1),
        ('1st Grade', 1),
        ('2', 2),
        ('2nd Grade', 2),
        ('3', 3),
        ('3rd Grade', 3),
        ('4', 4),
        ('4th Grade', 4),
        ('5', 5),
        ('5th Grade', 5),
        ('6', 6),
        ('6th Grade', 6),
        ('7', 7),
        ('7th Grade', 7),
        ('8', 8),
        ('8th Grade', 8),
        ('9', 9),
        ('9th Grade', 9),
        ('10', 10),
        ('10th Grade', 10),
        ('11', 11),
        ('11th Grade', 11),
        ('12', 12),
        ('12th Grade', 12)
), listed AS (
    SELECT s.workbook, s.tab, s.row_idx, s.cells, p.school, p.program_id
    FROM sheet_cells s JOIN school_programs p ON s.tab = p.tab
), headers AS (
    SELECT workbook, tab, min(row_idx) AS header_row
    FROM (
        SELECT workbook, tab, row_idx,
               list_transform(cells[1:5], lambda x: regexp_replace(coalesce(x, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS first5
        FROM listed
    )
    WHERE list_contains(first5, 'Grade') AND len(list_filter(first5, lambda x: contains(x, 'Budgeted Enrollment'))) > 0
    GROUP BY workbook, tab
), candidates AS (
    SELECT l.workbook, l.tab, l.row_idx, l.school, l.program_id, l.cells[1] AS label, l.cells[2] AS seats_text,
           regexp_replace(l.cells[1], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS tl,
           regexp_replace(l.cells[2], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS ts
    FROM listed l JOIN headers h ON l.workbook = h.workbook AND l.tab = h.tab AND l.row_idx > h.header_row
), parsed AS (
    SELECT c.*,
           CASE WHEN regexp_full_match(c.ts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(CAST(c.ts AS DOUBLE)) AS BIGINT) END AS seats,
           (c.label IS NULL OR c.tl = '') AS blank,
           coalesce(CAST(m.grade AS BIGINT),
                    CASE WHEN regexp_full_match(c.tl, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(CAST(c.tl AS DOUBLE)) AS BIGINT) END) AS g
    FROM candidates c LEFT JOIN budget_labels m ON c.tl = m.label
), kept AS (
    SELECT workbook, tab, row_idx, school, program_id,
           CAST(CASE WHEN blank THEN NULL ELSE g END AS DOUBLE) AS grade, seats AS budgeted_enrollment
    FROM parsed
    WHERE seats IS NOT NULL AND (blank OR g IS NOT NULL)
)
SELECT CASE WHEN isnan(grade) THEN NULL ELSE grade END AS grade,
       budgeted_enrollment, school, program_id, coalesce(year, '25-26') AS year
FROM budget_rows
WHERE coalesce(year, '25-26') <> '26-27'
UNION ALL
SELECT grade, budgeted_enrollment, school, program_id, '26-27' AS year FROM kept
