"""Budget extraction against a brute-force Python statement of the rules, on
random made-up workbook grids."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from seatplan.functions import BUDGET_GRADE_LABELS
from seatplan.operators.budget import extract_budget_grid
from tests.tables import GRID, SCHOOL_ROWS, schools

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
HEADERS = [["Grade", "Budgeted Enrollment"], ["", " Grade ", "26-27 Budgeted Enrollment"], ["grade", "Budgeted Enrollment"]]
LABELS = [None, "", " ", "TK", "K", "Kinder.", "3rd Grade", "6.0", " 7 ", "2026", "Total", "x", "k"]
SEATS = [None, "", "24", "30.9", "1,200", "n/a", " 12 ", "0", "-3"]


def number(text):
    if text is None:
        return None
    s = text.strip()
    return math.trunc(float(s)) if NUMBER.fullmatch(s) else None


def brute_force(rows):
    tabs = {tab: (pid, school) for pid, school, _, tab, _ in SCHOOL_ROWS}
    out = []
    for tab, (pid, school) in tabs.items():
        mine = [r for r in rows if r[1] == tab]
        headers = [i for _, _, i, cells in mine if "Grade" in [(c or "").strip() for c in cells[:5]] and any("Budgeted Enrollment" in (c or "").strip() for c in cells[:5])]
        if not headers:
            return None
        for _, _, i, cells in mine:
            if i <= min(headers):
                continue
            label = cells[0] if len(cells) > 0 else None
            seats = number(cells[1] if len(cells) > 1 else None)
            if seats is None:
                continue
            if label is None or label.strip() == "":
                out.append((None, seats, school, pid, "26-27"))
                continue
            s = label.strip()
            grade = BUDGET_GRADE_LABELS.get(s, number(s))
            if grade is not None:
                out.append((float(grade), seats, school, pid, "26-27"))
    return sorted(out, key=str)


row_cells = st.one_of(
    st.tuples(st.sampled_from(LABELS), st.sampled_from(SEATS)).map(list),
    st.sampled_from(LABELS).map(lambda v: [v]),
    st.sampled_from(HEADERS),
)


@st.composite
def grids(draw):
    rows = []
    for tab in ["Tab A", "Tab B", "Summary"]:
        cells = draw(st.lists(row_cells, min_size=1, max_size=8))
        at = draw(st.integers(0, len(cells)))
        cells.insert(at, ["Grade", "Budgeted Enrollment"])
        for i, c in enumerate(cells):
            rows.append(("W", tab, i, c))
            if draw(st.booleans()) and draw(st.booleans()):
                rows.append(("W", tab, i, c))  # an exact repeat in the export
    return rows


@settings(max_examples=15, deadline=None)
@given(grids())
def test_extraction_matches_brute_force(spark, rows):
    got = extract_budget_grid(spark.createDataFrame(rows, GRID), schools(spark)).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(rows)
