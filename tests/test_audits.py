"""Data-quality reports on small made-up rows."""

from __future__ import annotations

import datetime as dt

from seatplan.operators.audits import latest_intent_responses, repeat_registrations, roster_quality_by_year, unmatched_registration_schools
from tests.tables import INTENT, schools

T = dt.datetime(2026, 1, 1)
REG = "registration_id long, student_id long, fname string, lname string, school_name string, grade string, registered_at timestamp"


def test_repeat_registrations(spark):
    rows = [
        (1, 10, "a", "b", "Academy A", "K", T),
        (2, 10, "a", "b", "Academy B", "K", T + dt.timedelta(days=3)),
        (2, 10, "a", "b", "Academy B", "K", T + dt.timedelta(days=3)),
        (3, 11, "c", "d", "Academy A", "1", T),
        (3, 11, "c", "d", "Academy A", "1", T),
        (4, None, "e", "f", "Academy A", "1", T),
        (5, None, "e", "f", "Academy A", "1", T),
    ]
    got = [tuple(r) for r in repeat_registrations(spark.createDataFrame(rows, REG)).collect()]
    assert got == [(10, 2, 3, 2, T, T + dt.timedelta(days=3))]


def test_latest_intent_responses(spark):
    rows = [
        (1, 7, "n", "K", 1, "No", None, "web", T),
        (2, 7, "n", "K", 1, "Yes", None, "web", T + dt.timedelta(hours=1)),
        (3, 7, "n", "K", 1, "Maybe", None, "web", T + dt.timedelta(hours=1)),
        (4, 8, "m", "TK", 1, "Yes", None, "web", T),
        (4, 8, "m", "TK", 1, "Yes", None, "web", T),
        (5, None, "x", "TK", 1, "Yes", None, "web", T),
    ]
    got = sorted((r.student_id, r.response_id, r.student_returning) for r in latest_intent_responses(spark.createDataFrame(rows, INTENT)).collect())
    assert got == [(7, 3, "Maybe"), (8, 4, "Yes")]


def test_unmatched_registration_schools(spark):
    rows = [
        (1, 10, "a", "b", "Academy A", "K", T),
        (2, 11, "a", "b", "Academy A ", "K", T),
        (3, 11, "a", "b", "Academy A ", "K", T),
        (4, 12, "a", "b", None, "K", T),
        (5, None, "a", "b", None, "K", T),
    ]
    got = sorted((tuple(r) for r in unmatched_registration_schools(spark.createDataFrame(rows, REG), schools(spark)).collect()), key=str)
    assert got == sorted([("Academy A ", 2, 1), (None, 2, 1)], key=str)


def test_roster_quality_by_year(spark):
    roster = spark.createDataFrame(
        [
            (1, "AAA", 1, "26-27"),
            (1, "AAA", 1, "26-27"),
            (1, "AAA", 1, "26-27"),
            (2, "AAA ", 1, "26-27"),
            (3, None, None, "26-27"),
            (4, "DO", 2, None),
        ],
        "student_number long, school_name string, grade_level long, year string",
    )
    got = sorted((tuple(r) for r in roster_quality_by_year(roster, schools(spark)).collect()), key=str)
    assert got == sorted([("26-27", 5, 3, 1, 1, 1, 2), (None, 1, 1, 0, 0, 1, 0)], key=str)
