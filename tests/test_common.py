"""Shared helpers: the size-checked lookup and the spread repeat."""

from __future__ import annotations

from seatplan.operators.common import lookup, number_rows
from seatplan.operators.forecast import new_students
from tests.tables import REGISTRATIONS, schools


def _has_broadcast_hint(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_lookup_broadcasts_only_below_the_bound(spark):
    dim = schools(spark)
    assert _has_broadcast_hint(lookup(dim, max_rows=10))
    assert not _has_broadcast_hint(lookup(dim, max_rows=1))


def test_join_result_does_not_depend_on_the_strategy(spark, monkeypatch):
    regs = spark.createDataFrame(
        [(1, "A", "B", "Academy A", "K", None), (2, "C", "D", "Academy Z", "TK", 506)], REGISTRATIONS
    )
    broadcast = sorted(tuple(r) for r in new_students(regs, schools(spark)).collect())
    monkeypatch.setattr("seatplan.operators.forecast.lookup", lambda df, bounded_by=None: lookup(df, max_rows=0))
    shuffled = sorted(tuple(r) for r in new_students(regs, schools(spark)).collect())
    assert broadcast == shuffled == [(1, "B, A", "AAA", "0", "new", 1), (2, "D, C", None, "-1", "new", None)]


def test_validate_schools_rejects_repeated_keys(spark):
    import pytest

    from seatplan.operators.common import validate_schools

    validate_schools(schools(spark))
    dup = spark.createDataFrame(
        [(1, "AAA", "Academy A", "Tab A", None), (2, "BBB", "Academy B", "Tab A", None)],
        "program_id long, school string, full_name string, tab string, destination_label string",
    )
    with pytest.raises(ValueError, match="tab='Tab A' x2"):
        validate_schools(dup)


def test_lookup_is_checked_again_when_the_table_grows(spark, fresh_dir):
    path = f"{fresh_dir}/dim"
    spark.range(10).write.parquet(path)
    assert _has_broadcast_hint(lookup(spark.read.parquet(path), max_rows=100))
    spark.range(1000).write.mode("append").parquet(path)
    assert not _has_broadcast_hint(lookup(spark.read.parquet(path), max_rows=100))


def test_forecast_does_not_copy_rows(spark):
    from pyspark.sql import functions as F

    from seatplan.operators.forecast import count_incoming_students, count_returning_students, forecast_detail

    roster = spark.createDataFrame([(1, "25-26")] * 5, "student_number long, year string")
    answers = spark.createDataFrame(
        [(7, 1, "A", "K", 1, "Yes", None)],
        "response_id long, student_id long, student_name string, grade string, program_id long, student_returning string, school_attending string",
    ).withColumn("submitted_at", F.lit(None).cast("timestamp"))
    new = new_students(spark.createDataFrame([(2, "C", "D", "Academy A", "1", 5)], REGISTRATIONS), schools(spark))
    budget = spark.createDataFrame([(1.0, 9, 1, "26-27")], "grade double, budgeted_enrollment long, program_id long, year string")
    detail = forecast_detail(count_incoming_students(new, count_returning_students(roster, answers, schools(spark))), schools(spark), budget)
    assert "Generate" not in detail._jdf.queryExecution().optimizedPlan().toString()
    rows = sorted((r.grade, r.new, r.returning, r.budgeted_enrollment) for r in detail.collect())
    assert rows == [("1", 1, 0, 9), ("2", 0, 5, None)]


def test_number_rows_goes_on_across_ranges(spark):
    # One group holds most rows, so it spans many ranges.
    rows = [("hot", (i * 37) % 1000) for i in range(1000)] + [("b", 5), ("b", 2), (None, 9)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(6)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = {(r.k, r.v): r.n for r in number_rows(df, ["k"], ["v"], "n").collect()}
    finally:
        spark.conf.set(coalesce, before)
    assert got == {("hot", v): v + 1 for v in range(1000)} | {("b", 2): 1, ("b", 5): 2, (None, 9): 1}
