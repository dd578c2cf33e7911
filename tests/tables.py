"""Small made-up tables for hand-worked cases (two invented schools)."""

from __future__ import annotations

import datetime as dt

ROSTER = "student_number long, school_name string, grade_level long, year string"
BUDGET = "grade double, budgeted_enrollment long, school string, program_id long, year string"
SCHOOLS = "program_id long, school string, full_name string, tab string, destination_label string"
INTENT = (
    "response_id long, student_id long, student_name string, grade string, program_id long, "
    "student_returning string, school_attending string, source string, submitted_at timestamp"
)
REGISTRATIONS = "student_id long, fname string, lname string, school_name string, grade string, school_code_registering int"
GRID = "workbook string, tab string, row_idx long, cells array<string>"

SCHOOL_ROWS = [
    (1, "AAA", "Academy A", "Tab A", None),
    (2, "BBB", "Academy B", "Tab B", "Next B"),
]

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def schools(spark):
    return spark.createDataFrame(SCHOOL_ROWS, SCHOOLS)


def capacity_case(spark, extra_roster=(), extra_budget=()):
    """Roster and budget of the capacity case: expected 5 rows, 208 students, 448 seats."""
    roster = [(100, "AAA", 0, "26-27")]
    roster += [(101, "AAA", 1, "26-27"), (101, "AAA", 1, "26-27"), (102, "AAA", 1, "26-27")]
    roster += [(103, "AAA", 2, "26-27")]
    roster += [(1000 + i, "BBB", 6, "26-27") for i in range(203)]
    roster += [(2000 + i, "BBB", 8, "26-27") for i in range(5)]
    roster += [(3000 + i, "AAA", 0, "25-26") for i in range(4)]
    roster += list(extra_roster)
    budget = [
        (0.0, 16, "AAA", 1, "26-27"),
        (1.0, 2, "AAA", 1, "26-27"),
        (2.0, 0, "AAA", 1, "26-27"),
        (6.0, 400, "BBB", 2, "26-27"),
        (7.0, 30, "BBB", 2, "26-27"),
        (None, 18, "AAA", 1, "26-27"),
        (float("nan"), 430, "BBB", 2, "26-27"),
        (0.0, 99, "AAA", 1, "25-26"),
    ]
    budget += list(extra_budget)
    return spark.createDataFrame(roster, ROSTER), spark.createDataFrame(budget, BUDGET)


def grid_case(spark, drop_rows=()):
    """Tab A of the grid case; rows 1 and 7 are header-like."""
    rows = [
        ("W1", "Tab A", 0, ["4", "999"]),
        ("W1", "Tab A", 1, ["Grade", "26-27 Budgeted Enrollment"]),
        ("W1", "Tab A", 2, ["TK", "24"]),
        ("W1", "Tab A", 3, ["1st Grade", "30.9"]),
        ("W1", "Tab A", 4, [None, "54"]),
        ("W1", "Tab A", 5, ["Total", "54"]),
        ("W1", "Tab A", 6, ["2", "1,200"]),
        ("W1", "Tab A", 7, ["Grade", "Budgeted Enrollment"]),
        ("W1", "Tab A", 8, ["3", "0"]),
        ("W1", "Tab B", 0, ["Title", None, None]),
        ("W1", "Tab B", 1, ["", " Grade ", "Notes", "x", "Budgeted Enrollment 26-27"]),
        ("W1", "Tab B", 2, ["6.0", "400"]),
        ("W1", "Tab B", 2, ["6.0", "400"]),
        ("W1", "Tab B", 3, [" ", "400"]),
        ("W1", "Tab B", 4, ["x"]),
        ("W1", "Summary", 0, ["Grade", "Budgeted Enrollment"]),
        ("W1", "Summary", 1, ["5", "1"]),
    ]
    rows = [r for r in rows if not (r[1] == "Tab A" and r[2] in drop_rows)]
    return spark.createDataFrame(rows, GRID)
