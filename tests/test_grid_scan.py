"""Reading per-tab CSV exports back into ordered cell grids."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from seatplan.operators.budget import extract_budget_grid
from seatplan.sources.grid import grid_scan
from tests.tables import schools


def _write(root, workbook, tab, lines):
    folder = os.path.join(root, f"workbook={workbook}", f"tab={tab}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_rows_keep_file_order_across_many_files(spark, fresh_dir):
    # Made-up workbook exports: many small tabs, so several share a task.
    for w in range(3):
        for t in range(12):
            _write(fresh_dir, f"Plan rev {w}", f"Tab {t}", [f"{t},{i},x" for i in range(50)])
    got = grid_scan(spark, fresh_dir, width=4).collect()
    assert len(got) == 3 * 12 * 50
    for r in got:
        assert r.cells == [r.tab.split()[1], str(r.row_idx), "x"]


def test_scan_then_extract(spark, fresh_dir):
    _write(
        fresh_dir,
        "W1",
        "Tab A",
        ['Seat plan,,', '"",Grade,"26-27 Budgeted Enrollment"', "TK,24", '"Kinder.","1,200"', ",54", '"multi', 'line note",3'],
    )
    _write(fresh_dir, "W1", "Tab B", ["Grade,Budgeted Enrollment", "6.0,400", "x"])
    grid = grid_scan(spark, fresh_dir, width=5)
    rows = {(r.tab, r.row_idx): r.cells for r in grid.collect()}
    assert rows[("Tab A", 0)] == ["Seat plan"]
    assert rows[("Tab A", 4)] == [None, "54"]
    assert rows[("Tab A", 5)] == ["multi\nline note", "3"]
    got = sorted((r.school, r.grade, r.budgeted_enrollment) for r in extract_budget_grid(grid, schools(spark)).collect() if r.grade is not None)
    assert got == [("AAA", -1.0, 24), ("BBB", 6.0, 400)]


def test_plain_download_layout(spark, fresh_dir):
    # Made-up workbook and tab names with spaces, dots, a plus and a non-ASCII letter.
    names = [("Plan 26-27 rev 1", "VP Elem."), ("Plan 26-27 rev 1", "Online K-12"), ("Plan+2", "Año 1")]
    for w, t in names:
        os.makedirs(os.path.join(fresh_dir, w), exist_ok=True)
        with open(os.path.join(fresh_dir, w, f"{t}.csv"), "w", encoding="utf-8") as fh:
            fh.write("Grade,Budgeted Enrollment\n" + "\n".join(f"{g},{10 + g}" for g in range(5)) + "\n")
    got = grid_scan(spark, fresh_dir, width=3, layout="files").collect()
    assert {(r.workbook, r.tab) for r in got} == set(names)
    for r in got:
        assert r.cells == (["Grade", "Budgeted Enrollment"] if r.row_idx == 0 else [str(r.row_idx - 1), str(9 + r.row_idx)])


def test_cells_of_real_exports_come_back_in_full(spark, fresh_dir):
    # Made-up cells: quotes, commas, line breaks, trailing backslashes, and columns beyond Z.
    wide = [f"c{i}" for i in range(30)]
    rows = [['say "hi", ok', "a\\"], ["x", "two\nlines", "b\\"], [], wide, [None, "5"]]
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    os.makedirs(os.path.join(fresh_dir, "W"))
    with open(os.path.join(fresh_dir, "W", "T.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeff" + "\r\n".join(",".join(map(quoted, r)) for r in rows))
    got = grid_scan(spark, fresh_dir, layout="files").orderBy("row_idx").collect()
    assert [r.cells for r in got] == rows
    assert [r.row_idx for r in got] == list(range(5))
    with pytest.raises(PySparkException, match="over the width of 26"):
        grid_scan(spark, fresh_dir, width=26, layout="files").collect()


def test_downloaded_tabs_equal_a_plain_csv_reader(spark, data_root):
    import csv
    import io

    from seatplan.plans.queries import tab_export_scan

    tables = f"{data_root}/sf0.01"
    got = {}
    for r in tab_export_scan(spark, tables).orderBy("workbook", "tab", "row_idx").collect():
        got.setdefault((r.workbook, r.tab), []).append([c or "" for c in r.cells])
    exports = {(r.workbook, r.tab): r.content for r in spark.read.parquet(f"{tables}/tab_exports.parquet").collect()}
    assert got.keys() == exports.keys()
    for key, content in exports.items():
        rows = list(csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")))
        width = max(map(len, rows))
        assert [r + [""] * (width - len(r)) for r in got[key]] == [r + [""] * (width - len(r)) for r in rows]
