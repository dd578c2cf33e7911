"""Returning students against a brute-force Python statement of the rules, on
random made-up survey answers and rosters."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from seatplan.functions import SURVEY_GRADE_LABELS
from seatplan.operators.forecast import returning_students
from tests.tables import INTENT, ROSTER, SCHOOL_ROWS, schools

T0 = dt.datetime(2026, 2, 1)
LABELS = ["TK", "K", "Kindergarten", "1st Grade", "11th Grade", "12th Grade", "5", "k", None]
ANSWERS = ["Yes", "Maybe", "No", "yes", None]
DESTINATIONS = [None, "TBD", "", "Next B", "Next B ", "Elsewhere"]

responses = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 6)),
        st.sampled_from(LABELS),
        st.sampled_from([1, 2, None, 99]),
        st.sampled_from(ANSWERS),
        st.sampled_from(DESTINATIONS),
    ),
    max_size=30,
)
rosters = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["24-25", "25-26"])), max_size=20)


def brute_force(resp_rows, roster_rows):
    per_student = Counter(sid for sid, _ in roster_rows)
    acronym = {pid: school for pid, school, *_ in SCHOOL_ROWS}
    dest = {label: (pid, school) for pid, school, _, _, label in SCHOOL_ROWS if label is not None}
    out = []
    for rid, (sid, label, pid, answer, where) in enumerate(resp_rows):
        if sid is None or per_student[sid] == 0:
            continue
        if not (answer == "Yes" or (answer == "Maybe" and where is not None and where != "TBD")):
            continue
        if label not in SURVEY_GRADE_LABELS or SURVEY_GRADE_LABELS[label] + 1 > 12:
            continue
        program, school = dest.get(where, (pid, acronym.get(pid)))
        out += [(rid, sid, SURVEY_GRADE_LABELS[label] + 1, program, school)] * per_student[sid]
    return sorted(out, key=str)


@settings(max_examples=15, deadline=None)
@given(responses, rosters)
def test_returning_matches_brute_force(spark, resp_rows, roster_rows):
    intent = spark.createDataFrame(
        [(rid, sid, "n", label, pid, answer, where, "web", T0) for rid, (sid, label, pid, answer, where) in enumerate(resp_rows)],
        INTENT,
    )
    roster = spark.createDataFrame([(sid, "AAA", 1, year) for sid, year in roster_rows], ROSTER)
    got = returning_students(roster, intent, schools(spark)).select("response_id", "student_id", "grade", "program_id", "school")
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(resp_rows, roster_rows)
