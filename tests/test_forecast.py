"""Forecast: returning and new students, stacking, totals, reshaping."""

from __future__ import annotations

from seatplan.operators import forecast as Fc
from seatplan.operators import reshape
from seatplan.operators.audits import intent_counts, survey_grade_audit
from tests.tables import INTENT, REGISTRATIONS, ROSTER, T0, schools


def _intent_case(spark):
    # (id, roster rows, grade, answer, destination); all in program 1.
    cases = [
        (1, 2, "Kindergarten", "Yes", None),
        (2, 1, "K", "Yes", "TBD"),
        (3, 1, "2nd Grade", "Maybe", "Next B"),
        (4, 1, "TK", "Maybe", "Elsewhere"),
        (5, 1, "TK", "Maybe", "TBD"),
        (6, 1, "TK", "Maybe", None),
        (7, 1, "TK", "No", "Next B"),
        (8, 1, "12th Grade", "Yes", None),
        (9, 1, "5", "Yes", None),
        (10, 0, "TK", "Yes", None),
    ]
    roster = [(sid, "AAA", 0, "25-26") for sid, n, *_ in cases for _ in range(n)]
    intent = [(100 + sid, sid, f"Student {sid}", g, 1, a, d, "web", T0) for sid, _, g, a, d in cases]
    return spark.createDataFrame(roster, ROSTER), spark.createDataFrame(intent, INTENT)


def test_returning_case(spark):
    roster, intent = _intent_case(spark)
    got = sorted((r.student_id, r.grade, r.program_id, r.school) for r in Fc.returning_students(roster, intent, schools(spark)).collect())
    assert got == [(1, 1, 1, "AAA"), (1, 1, 1, "AAA"), (2, 2, 1, "AAA"), (3, 3, 2, "BBB"), (4, 0, 1, "AAA")]


def test_returning_by_year_keeps_each_response_once(spark):
    roster, intent = _intent_case(spark)
    got = sorted(r.student_id for r in Fc.returning_students_by_year(roster, intent, schools(spark), "25-26").collect())
    assert got == [1, 2, 3, 4]
    assert Fc.returning_students_by_year(roster, intent, schools(spark), "26-27").count() == 0


def test_destination_needs_exact_label(spark):
    rows = [(1, 1, "a", "K", 1, "Yes", "Next B ", "web", T0), (2, 2, "b", "K", None, "Yes", "Next B", "web", T0), (3, 3, "c", "K", 77, "No", None, "web", T0)]
    got = sorted(
        (r.response_id, r.program_id, r.school)
        for r in Fc.resolve_destination_school(spark.createDataFrame(rows, INTENT), schools(spark)).collect()
    )
    assert got == [(1, 1, "AAA"), (2, 2, "BBB"), (3, 77, None)]


def _registrations(spark):
    rows = [(11, "Sam", "Doe", "Academy A", "K", 506), (12, None, "Roe", "Academy B", "Kindergarten", None), (13, "Kit", "Poe", "Unknown", "7", 100)]
    return spark.createDataFrame(rows, REGISTRATIONS)


def test_new_students_case(spark):
    got = sorted(tuple(r) for r in Fc.new_students(_registrations(spark), schools(spark)).collect())
    assert got == [
        (11, "Doe, Sam", "AAA", "0", "new", 1),
        (12, None, "BBB", "Kindergarten", "new", 2),
        (13, "Poe, Kit", None, "7", "new", None),
    ]


def test_incoming_stacks_both_cohorts(spark):
    roster, intent = _intent_case(spark)
    incoming = Fc.incoming_students(Fc.new_students(_registrations(spark), schools(spark)), Fc.returning_students(roster, intent, schools(spark)))
    rows = incoming.collect()
    assert len(rows) == 8
    assert sum(r.new_or_returning == "new" for r in rows) == 3
    assert {r.grade for r in rows if r.new_or_returning == "returning"} == {"0", "1", "2", "3"}
    assert all(r.response_id is None for r in rows if r.new_or_returning == "new")


def test_program_totals_case(spark):
    detail = spark.createDataFrame(
        [(1, None, "10", 1, 2, 3, None), (1, "AAA", "2", 4, None, 4, None), (None, None, "7", 1, 0, 1, None)],
        "program_id long, school string, grade string, new long, returning long, total_enrollment long, budgeted_enrollment long",
    )
    got = [tuple(r) for r in Fc.program_totals(detail).collect()]
    assert got == [
        (1, None, "10", 1, 2, 3, None),
        (1, "AAA", "2", 4, None, 4, None),
        (1, "AAA", "total", 5, 2, 7, 0),
        (None, None, "7", 1, 0, 1, None),
    ]


def test_total_comes_after_text_ordered_grades(spark):
    detail = spark.createDataFrame(
        [(5, "S", g, 1, 0, 1, None) for g in ["-1", "0", "1", "2", "9", "10", "12"]],
        "program_id long, school string, grade string, new long, returning long, total_enrollment long, budgeted_enrollment long",
    )
    assert [r.grade for r in Fc.program_totals(detail).collect()] == ["-1", "0", "1", "10", "12", "2", "9", "total"]


def test_forecast_detail_attaches_budget_by_grade_text(spark):
    incoming = spark.createDataFrame(
        [(1, "a", "AAA", "0", "new", 1, None, None), (2, "b", "AAA", "0", "returning", 1, 9, T0), (3, "c", None, "Kindergarten", "new", 1, None, None)],
        "student_id long, student_name string, school string, grade string, new_or_returning string, program_id long, response_id long, submitted_at timestamp",
    )
    budget = spark.createDataFrame([(0.0, 16, "AAA", 1, "26-27"), (0.0, 4, "AAA", 1, "26-27"), (None, 50, "AAA", 1, "26-27")], "grade double, budgeted_enrollment long, school string, program_id long, year string")
    got = sorted((tuple(r) for r in Fc.forecast_detail(incoming, schools(spark), budget).collect()), key=str)
    assert got == sorted([(1, "AAA", "0", 1, 1, 2, 20), (1, "AAA", "Kindergarten", 1, 0, 1, None)], key=str)


def test_flag_transitioning(spark):
    got = [r.transitioning_to_network_school for r in Fc.flag_transitioning(_registrations(spark)).orderBy("student_id").collect()]
    assert got == ["Yes", "No", "No"]


def test_prefix_split(spark):
    df = spark.createDataFrame([(1, 2, 3.5, "x", "y")], "id long, r_id long, r_r_fee double, R_x string, year_r_ string")
    reg, apps = reshape.split_by_prefix(df)
    assert reg.columns == ["id", "r_fee"] and apps.columns == ["id", "R_x", "year_r_"]
    keyed = reshape.split_registration_columns(df, key="id")
    assert keyed.columns == ["id", "id", "r_fee"]


def test_intent_counts_weight_by_roster_rows(spark):
    roster, intent = _intent_case(spark)
    got = [tuple(r) for r in intent_counts(roster, intent).collect()]
    assert got == [("Yes", 5), ("Maybe", 4), ("No", 1)]


def test_survey_grade_audit(spark):
    _, intent = _intent_case(spark)
    got = {r.grade: (r.survey_grade, r.next_grade, r.kept, r.responses) for r in survey_grade_audit(intent).collect()}
    assert got["K"] == (1, 2, True, 1)
    assert got["12th Grade"] == (12, 13, False, 1)
    assert got["5"] == (None, None, False, 1)
    assert got["TK"] == (-1, 0, True, 5)


def test_grade_span_check(spark):
    from seatplan.operators.audits import grade_span_check

    spans = spark.createDataFrame(
        [(1, "AAA", "Academy A", "Tab A", None, -1, 5), (2, "BBB", "Academy B", "Tab B", "Next B", 6, 8)],
        "program_id long, school string, full_name string, tab string, destination_label string, grade_low int, grade_high int",
    )
    roster = spark.createDataFrame(
        [(1, "AAA", 5, "26-27"), (2, "AAA", 6, "26-27"), (3, "AAA", 6, "26-27"), (4, "BBB", 99, "26-27"), (5, "BBB", 99, "25-26"), (6, "ZZZ", 40, "26-27")],
        ROSTER,
    )
    budget = spark.createDataFrame(
        [(2026.0, 30, "AAA", 1, "26-27"), (7.0, 30, "BBB", 2, "26-27"), (None, 30, "BBB", 2, "26-27"), (-2.0, 5, "AAA", 1, "25-26")],
        "grade double, budgeted_enrollment long, school string, program_id long, year string",
    )
    got = sorted(tuple(r) for r in grade_span_check(roster, budget, spans).collect())
    assert got == [
        ("budget", "AAA", 1, 2026, -1, 5, 1, 30),
        ("roster", "AAA", 1, 6, -1, 5, 2, None),
        ("roster", "BBB", 2, 99, 6, 8, 1, None),
    ]


def test_repeat_rows_handles_huge_counts(spark):
    from seatplan.operators.common import repeat_rows

    df = spark.createDataFrame([("a", 1), ("b", 10_000), ("c", 4096), ("d", 4097)], "k string, n long")
    got = {r.k: r.c for r in repeat_rows(df, "n", chunk=4096).groupBy("k").count().withColumnRenamed("count", "c").collect()}
    assert got == {"a": 1, "b": 10_000, "c": 4096, "d": 4097}


def test_program_totals_equal_their_details(spark):
    import random

    rng = random.Random(11)
    rows = []
    for pid in [1, 2, 3, None]:
        for g in rng.sample(["-1", "0", "1", "2", "5", "10", "12", None], 5):
            rows.append((pid, rng.choice(["AAA", "BBB", None]), g, rng.randint(0, 9), rng.choice([None, rng.randint(0, 9)]), rng.randint(0, 20), rng.choice([None, rng.randint(0, 50)])))
    detail = spark.createDataFrame(
        rows, "program_id long, school string, grade string, new long, returning long, total_enrollment long, budgeted_enrollment long"
    )
    out = Fc.program_totals(detail).collect()
    details = [r for r in out if r.grade != "total"]
    totals = {r.program_id: r for r in out if r.grade == "total"}
    assert sorted(map(tuple, details), key=str) == sorted(rows, key=str)
    assert set(totals) == {1, 2, 3}
    for pid, t in totals.items():
        mine = [r for r in rows if r[0] == pid]
        for i, m in enumerate(["new", "returning", "total_enrollment", "budgeted_enrollment"], start=3):
            assert t[m] == sum(r[i] or 0 for r in mine)
        schools = [r[1] for r in mine if r[1] is not None]
        assert t.school == (min(schools) if schools else None)


def test_hot_student_repeats_exactly(spark):
    # One made-up student holds thousands of roster rows; each response must repeat once per row.
    roster = spark.createDataFrame([(7, "AAA", 3, "25-26")] * 9000 + [(8, "AAA", 3, "25-26")], ROSTER)
    intent = spark.createDataFrame(
        [(1, 7, "a", "3rd Grade", 1, "Yes", None, "web", T0), (2, 7, "a", "3rd Grade", 1, "Yes", None, "web", T0), (3, 8, "b", "TK", 1, "Yes", None, "web", T0)],
        INTENT,
    )
    got = Fc.returning_students(roster, intent, schools(spark)).groupBy("response_id").count().collect()
    assert {r.response_id: r["count"] for r in got} == {1: 9000, 2: 9000, 3: 1}
    assert [tuple(r) for r in intent_counts(roster, intent).collect()] == [("Yes", 18001)]


def test_forecast_seat_gap(spark):
    detail = spark.createDataFrame(
        [(1, "AAA", "0", 1, 0, 1, 16), (1, "AAA", "1", 30, 3, 33, 30), (1, "AAA", "2", 1, 0, 1, 0), (2, None, "7", 2, 0, 2, None)],
        "program_id long, school string, grade string, new long, returning long, total_enrollment long, budgeted_enrollment long",
    )
    got = {r.grade: (r.seats_open, r.percent_of_seats_filled) for r in Fc.forecast_seat_gap(detail).collect()}
    assert got == {"0": (15, 0.062), "1": (-3, 1.1), "2": (-1, None), "7": (None, None)}
