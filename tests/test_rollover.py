"""Rolling the seat plan over to a new year, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from seatplan.plans import queries
from seatplan.plans.jobs import read_budget_table, roll_over_year
from tests.tables import BUDGET, ROSTER, schools

EXPORTS = "workbook string, tab string, content string, exported_at timestamp"
OLD, NEW = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
TAB_A = 'Notes,"two\r\nlines"\r\nGrade,Budgeted Enrollment\r\nK,10\r\n"1st Grade","4"\r\n,14\r\n'
TAB_B = "Grade,Budgeted Enrollment\n6,30"


def exports(spark, tab_a=TAB_A):
    rows = [
        ("W1", "Tab A", "Grade,Budgeted Enrollment\nK,99\n", OLD),
        ("W2", "Tab A", "Grade,Budgeted Enrollment\nK,98\n", NEW),
        ("W3", "Tab A", tab_a, OLD),
        ("W3", "Tab B", TAB_B, NEW),
        ("W3", "Tab B", TAB_B, NEW),
    ]
    return spark.createDataFrame(rows, EXPORTS)


def stored(spark):
    rows = [
        (0.0, 5, "AAA", 1, "26-27"),
        (0.0, 8, "AAA", 1, None),
        (6.0, 20, "BBB", 2, "25-26"),
        (7.0, None, "BBB", 2, "25-26"),
        (0.0, 7, "AAA", 1, "24-25"),
    ]
    return spark.createDataFrame(rows, BUDGET)


def roster(spark, *more):
    rows = [(1, "AAA", 0, "26-27"), (1, "AAA", 0, "26-27"), (2, "BBB", 6, "26-27"), (2, "BBB", 6, "25-26"), *more]
    return spark.createDataFrame(rows, ROSTER)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rollover_loads_freezes_and_publishes(spark, fresh_dir):
    got = rows(roll_over_year(exports(spark), schools(spark), stored(spark), roster(spark), fresh_dir))
    live = [
        ("AAA", 0, 2, 10, 8, 0.2, "26-27", 1),
        ("AAA", 1, 0, 4, 4, 0.0, "26-27", 1),
        ("BBB", 6, 1, 30, 29, 0.033, "26-27", 2),
    ]
    prior = [("AAA", 0, 0, 8, 8, 0.0, "25-26", 1), ("BBB", 6, 1, 20, 19, 0.05, "25-26", 2)]
    assert got == sorted(live + prior, key=str)
    assert rows(spark.read.parquet(f"{fresh_dir}/budgeted_enrollment_capacity")) == sorted(live, key=str)
    assert rows(spark.read.parquet(f"{fresh_dir}/capacity_25-26")) == sorted(prior, key=str)
    years = [r.year for r in read_budget_table(spark, f"{fresh_dir}/budgeted_enrollment").collect()]
    assert sorted(years) == ["24-25"] + ["25-26"] * 3 + ["26-27"] * 4

    # A rerun writes no second budget table; a changed roster leaves the prior year's report alone.
    tables = sorted(os.listdir(fresh_dir))
    changed = roster(spark, (3, "BBB", 6, "25-26"), (3, "BBB", 6, "26-27"))
    roll_over_year(exports(spark), schools(spark), stored(spark), changed, fresh_dir)
    assert sorted(os.listdir(fresh_dir)) == tables
    assert rows(spark.read.parquet(f"{fresh_dir}/capacity_25-26")) == sorted(prior, key=str)
    assert ("BBB", 6, 2, 30, 28, 0.067, "26-27", 2) in rows(spark.read.parquet(f"{fresh_dir}/budgeted_enrollment_capacity"))


def test_failed_checks_write_nothing(spark, fresh_dir):
    with pytest.raises(ValueError):
        roll_over_year(exports(spark, "K,1\n"), schools(spark), stored(spark), roster(spark), fresh_dir)
    with pytest.raises(PySparkException):
        roll_over_year(exports(spark), schools(spark), stored(spark), roster(spark, (4, "AAA", None, "26-27")), fresh_dir)
    with pytest.raises(ValueError):
        roll_over_year(exports(spark).limit(0), schools(spark), stored(spark), roster(spark), fresh_dir)
    assert os.listdir(fresh_dir) == []
