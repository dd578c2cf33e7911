"""The hourly refresh: checks before writes, CSV snapshot, replaced table, audit."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException

from seatplan.plans import jobs
from seatplan.schemas import CAPACITY_SCHEMA
from tests.tables import capacity_case


def _csv_lines(path):
    files = glob.glob(os.path.join(path, "*.csv"))
    assert [os.path.basename(f) for f in files] == ["budgeted_enrollment_capacity.csv"]
    with open(files[0]) as fh:
        return fh.read().splitlines()


def test_refresh_writes_snapshot_and_table(spark, fresh_dir):
    roster, budget = capacity_case(spark)
    snap, table, audit = (os.path.join(fresh_dir, n) for n in ("snap", "table", "audit"))
    result = jobs.refresh_capacity(roster, budget, snap, table, "26-27", audit_path=audit)
    assert (result.rows, result.students, result.seats, result.snapshot_written) == (5, 208, 448, True)
    lines = _csv_lines(snap)
    assert lines[0] == ",".join(CAPACITY_SCHEMA.fieldNames())
    assert lines[1:] == [
        "AAA,0,1,16,15,0.062,26-27,1",
        "AAA,1,3,2,-1,1.5,26-27,1",
        "AAA,2,1,0,-1,,26-27,1",
        "BBB,6,203,400,197,0.507,26-27,2",
        "BBB,7,0,30,30,0.0,26-27,2",
    ]
    written = spark.read.parquet(table)
    assert written.schema == CAPACITY_SCHEMA
    assert written.count() == 5
    rec = spark.read.parquet(audit).collect()
    assert len(rec) == 1 and rec[0].rows == 5 and rec[0].students == 208 and rec[0].checksum == result.checksum
    # A rerun over the same input gives the same table and snapshot.
    again = jobs.refresh_capacity(roster, budget, snap, table, "26-27")
    assert again.checksum == result.checksum and _csv_lines(snap) == lines


def test_failed_check_leaves_outputs(spark, fresh_dir):
    roster, budget = capacity_case(spark)
    snap, table = os.path.join(fresh_dir, "snap"), os.path.join(fresh_dir, "table")
    jobs.refresh_capacity(roster, budget, snap, table)
    bad_roster, _ = capacity_case(spark, extra_roster=[(1, "AAA", None, "26-27")])
    with pytest.raises(PySparkException, match="NULL grade_level"):
        jobs.refresh_capacity(bad_roster, budget, snap, table)
    assert spark.read.parquet(table).count() == 5
    assert len(_csv_lines(snap)) == 6


def test_empty_report_replaces_table_but_writes_no_snapshot(spark, fresh_dir):
    roster, budget = capacity_case(spark)
    snap, table = os.path.join(fresh_dir, "snap"), os.path.join(fresh_dir, "table")
    result = jobs.refresh_capacity(roster, budget, snap, table, year="30-31")
    assert (result.rows, result.students, result.seats, result.snapshot_written) == (0, 0, 0, False)
    assert not os.path.exists(snap)
    written = spark.read.parquet(table)
    assert written.count() == 0 and written.schema == CAPACITY_SCHEMA


def test_refresh_logs_rows_students_and_seats(spark, fresh_dir, caplog):
    roster, budget = capacity_case(spark)
    with caplog.at_level("INFO", logger="seatplan"):
        jobs.refresh_capacity(roster, budget, os.path.join(fresh_dir, "s"), os.path.join(fresh_dir, "t"))
    assert "rows=5, students=208, seats=448" in caplog.text
