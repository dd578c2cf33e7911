"""Budget extraction from cell grids, checks, and the yearly load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seatplan.operators import budget as B
from seatplan.plans import jobs
from tests.tables import BUDGET, capacity_case, grid_case, schools


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_grid_case(spark):
    got = _sorted(B.extract_budget_grid(grid_case(spark), schools(spark), "26-27").collect())
    assert got == _sorted(
        [
            (-1.0, 24, "AAA", 1, "26-27"),
            (1.0, 30, "AAA", 1, "26-27"),
            (None, 54, "AAA", 1, "26-27"),
            (3.0, 0, "AAA", 1, "26-27"),
            (6.0, 400, "BBB", 2, "26-27"),
            (6.0, 400, "BBB", 2, "26-27"),
            (None, 400, "BBB", 2, "26-27"),
        ]
    )


def test_missing_header_fails(spark):
    with pytest.raises(ValueError, match="Tab A: no header"):
        B.extract_budget_grid(grid_case(spark, drop_rows=(1, 7)), schools(spark))


def test_later_header_is_used_when_first_is_missing(spark):
    got = B.extract_budget_grid(grid_case(spark, drop_rows=(1,)), schools(spark)).where("school = 'AAA'").collect()
    assert [(r.grade, r.budgeted_enrollment) for r in got] == [(3.0, 0)]


def test_missing_tab_fails(spark):
    grid = grid_case(spark).where(F.col("tab") != "Tab B")
    with pytest.raises(ValueError, match="Tab B: tab missing"):
        B.extract_budget_grid(grid, schools(spark))


def test_tab_check_reports_instead_of_failing(spark):
    grid = grid_case(spark, drop_rows=(1, 7)).where(F.col("tab") != "Tab B")
    got = _sorted(B.budget_tab_check(grid, schools(spark)).collect())
    assert got == _sorted([("W1", "Tab A", "AAA", True, None, 0, False), ("W1", "Tab B", "BBB", False, None, 0, False)])


def test_total_check_and_summary(spark):
    got = {r.tab: r for r in B.budget_total_check(grid_case(spark), schools(spark)).collect()}
    assert (got["Tab A"].grade_seats, got["Tab A"].total_rows, got["Tab A"].total_seats, got["Tab A"].matches) == (54, 1, 54, True)
    assert (got["Tab B"].grade_seats, got["Tab B"].total_seats, got["Tab B"].matches) == (800, 400, False)
    summary = B.budget_summary(B.extract_budget_grid(grid_case(spark), schools(spark))).collect()
    assert [tuple(r) for r in summary] == [(7, 854, 454)]


def test_grade_label_audit(spark):
    got = {r.label: (r.grade, r.blank, r.dropped, r.row_count) for r in B.grade_label_audit(grid_case(spark), schools(spark)).collect()}
    assert got["TK"] == (-1, False, False, 1)
    assert got["Total"] == (None, False, True, 1)
    assert got[None] == (None, True, False, 1)
    assert got["6.0"] == (6, False, False, 2)
    assert got["Grade"] == (None, False, True, 1)


def test_budget_by_year_counts_totals_but_sums_grades(spark):
    _, budget = capacity_case(spark, extra_budget=[(1.0, None, "AAA", 1, None), (None, 7, "AAA", 1, None)])
    got = [tuple(r) for r in B.budget_by_year(budget).collect()]
    assert got == [(None, 2, 0), ("25-26", 1, 99), ("26-27", 7, 448)]


def test_backfill_is_idempotent_and_adds_missing_year(spark):
    rows = [(1.0, 10, "AAA", 1, None), (float("nan"), 20, "AAA", 1, "26-27"), (1.0, 10, "AAA", 1, "25-26")]
    df = spark.createDataFrame(rows, BUDGET)
    once = B.backfill_budget_years(df, "25-26")
    twice = B.backfill_budget_years(once, "25-26")
    assert _sorted(once.collect()) == _sorted(twice.collect())
    assert _sorted(once.collect()) == _sorted([(1.0, 10, "AAA", 1, "25-26"), (None, 20, "AAA", 1, "26-27"), (1.0, 10, "AAA", 1, "25-26")])
    no_year = B.backfill_budget_years(df.drop("year"), "24-25")
    assert {r.year for r in no_year.collect()} == {"24-25"}


def _load_case(spark):
    # Stored table: (1, 10, untagged), (1, 20, 26-27), (2, 20, 26-27).
    stored = spark.createDataFrame(
        [(1.0, 10, "AAA", 1, None), (1.0, 20, "AAA", 1, "26-27"), (2.0, 20, "AAA", 1, "26-27")], BUDGET
    )
    grid = spark.createDataFrame(
        [
            ("W", "Tab A", 0, ["Grade", "Budgeted Enrollment"]),
            ("W", "Tab A", 1, ["1", "25"]),
            ("W", "Tab A", 2, ["", "25"]),
            ("W", "Tab B", 0, ["Grade", "Budgeted Enrollment"]),
        ],
        "workbook string, tab string, row_idx long, cells array<string>",
    )
    return stored, grid


def test_load_budget_year_replaces_one_year_and_reruns_cleanly(spark, fresh_dir):
    stored, grid = _load_case(spark)
    table = os.path.join(fresh_dir, "budget")
    report = [tuple(r) for r in jobs.load_budget_year(grid, schools(spark), table, "26-27", "25-26", stored=stored).collect()]
    assert report == [("25-26", 1, 10), ("26-27", 2, 25)]
    first = _sorted(jobs.read_budget_table(spark, table).collect())
    # Load again over the result, from the table itself: nothing changes.
    again = jobs.load_budget_year(grid, schools(spark), table, "26-27", "25-26", stored=jobs.read_budget_table(spark, table))
    assert [tuple(r) for r in again.collect()] == report
    assert _sorted(jobs.read_budget_table(spark, table).collect()) == first


def test_in_place_load_rewrites_only_the_load_year(spark, fresh_dir):
    stored, grid = _load_case(spark)
    table = os.path.join(fresh_dir, "budget")
    # An unmigrated, year-partitioned table: the NULL year sits in its own partition.
    stored.write.partitionBy("year").parquet(table)
    report = [tuple(r) for r in jobs.load_budget_year(grid, schools(spark), table, "26-27", "25-26").collect()]
    assert report == [("25-26", 1, 10), ("26-27", 2, 25)]
    prior = sorted(os.listdir(os.path.join(table, "year_key=y25-26")))
    again = [tuple(r) for r in jobs.load_budget_year(grid, schools(spark), table, "26-27", "25-26").collect()]
    assert again == report
    assert sorted(os.listdir(os.path.join(table, "year_key=y25-26"))) == prior
    assert not any(name.startswith("year_key=__HIVE") for name in os.listdir(table))


def test_failed_load_writes_nothing(spark, fresh_dir):
    stored = spark.createDataFrame([(1.0, 10, "AAA", 1, None)], BUDGET)
    table = os.path.join(fresh_dir, "budget")
    with pytest.raises(ValueError):
        jobs.load_budget_year(grid_case(spark, drop_rows=(1, 7)), schools(spark), table, stored=stored)
    assert not os.path.exists(table)
    empty_grid = grid_case(spark).where("row_idx <= 1 OR tab = 'Tab B' AND row_idx <= 1")
    with pytest.raises(ValueError, match="empty"):
        jobs.load_budget_year(empty_grid, schools(spark), table, stored=stored)
    assert not os.path.exists(table)


def test_load_diff(spark):
    _, stored = capacity_case(spark)
    extract = B.extract_budget_grid(grid_case(spark), schools(spark))
    got = {(r.program_id, r.grade): (r.stored_seats, r.loaded_seats, r.change) for r in B.budget_load_diff(stored, extract).collect()}
    assert got[(1, 0.0)] == (16, None, None)
    assert got[(1, None)] == (18, 54, 36)
    assert got[(2, None)] == (430, 400, -30)
    assert got[(2, 6.0)] == (400, 800, 400)
    assert (1, 1.0) in got and got[(1, 1.0)] == (2, 30, 28)


def test_tab_check_with_several_lists_of_tabs(spark, monkeypatch):
    monkeypatch.setattr(B, "TABS_PER_LIST", 1)
    grid = grid_case(spark, drop_rows=(1, 7)).where(F.col("tab") != "Tab B")
    got = _sorted(B.budget_tab_check(grid, schools(spark)).collect())
    assert got == _sorted([("W1", "Tab A", "AAA", True, None, 0, False), ("W1", "Tab B", "BBB", False, None, 0, False)])


def test_load_adds_the_year_column_when_the_table_lacks_it(spark, fresh_dir):
    stored, grid = _load_case(spark)
    table = os.path.join(fresh_dir, "budget")
    report = jobs.load_budget_year(grid, schools(spark), table, "26-27", "25-26", stored=stored.drop("year")).collect()
    # Every legacy row becomes 25-26, including those that were tagged 26-27 before the column was lost.
    assert [tuple(r) for r in report] == [("25-26", 3, 50), ("26-27", 2, 25)]


def test_load_in_place_restores_a_table_that_a_stop_left_aside(spark, fresh_dir):
    stored, grid = _load_case(spark)
    table = os.path.join(fresh_dir, "budget")
    before = jobs.load_budget_year(grid, schools(spark), table, "26-27", "25-26", stored=stored).collect()
    os.rename(table, f"{table}.previous-0123456789ab")  # as a stop between the two renames leaves it
    assert jobs.load_budget_year(grid, schools(spark), table, "26-27", "25-26").collect() == before


def test_migration_keeps_empty_years(spark, fresh_dir):
    table = os.path.join(fresh_dir, "budget")
    rows = [(1.0, 10, "AAA", 1, ""), (2.0, 20, "AAA", 1, None), (3.0, 30, "AAA", 1, "25-26")]
    stored = spark.createDataFrame(rows, "grade double, budgeted_enrollment long, school string, program_id long, year string")
    for source in (stored, None):
        source = jobs.read_budget_table(spark, table) if source is None else source
        migrated = jobs.migrate_budget_table(source, table, "24-25")
        assert sorted((r.grade, r.year) for r in migrated.collect()) == [(1.0, ""), (2.0, "24-25"), (3.0, "25-26")]
