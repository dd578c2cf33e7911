"""Streaming jobs: after all input has arrived, across a stop and restart, the
result equals the batch job over the whole table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from seatplan.operators import forecast
from seatplan.operators.audits import intent_counts
from seatplan.streaming import (
    file_stream,
    read_latest,
    start_capacity_stream,
    start_intent_counts_stream,
    start_new_students_stream,
)
from tests.tables import INTENT, REGISTRATIONS, capacity_case, schools

ROSTER_T = "student_number long, school_name string, grade_level long, year string, changed_at timestamp"


def _arrive(df, inbox, parts, tag, seed=7):
    """Land ``df`` in ``inbox`` as ``parts`` Parquet files, one arrival each.

    Each file is written in a staging folder beside the inbox and then moved
    in, so the stream never sees a half-written file.
    """
    staging = inbox + ".staging"
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=seed)):
        folder = os.path.join(staging, f"{tag}-{i}")
        piece.coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, name), os.path.join(inbox, f"{tag}-{i:03d}.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _roster_with_times(spark, **kw):
    roster, budget = capacity_case(spark, **kw)
    t0 = dt.datetime(2026, 1, 1)
    timed = spark.createDataFrame(
        [(*r, t0 + dt.timedelta(minutes=i if i % 10 else -1000)) for i, r in enumerate(roster.collect())], ROSTER_T
    )
    return timed, budget


def test_capacity_stream_fails_on_null_grade(spark, fresh_dir):
    roster, budget = _roster_with_times(spark, extra_roster=[(9, "AAA", None, "26-27")])
    inbox = os.path.join(fresh_dir, "inbox")
    os.makedirs(inbox)
    _arrive(roster, inbox, 1, "all")
    q = start_capacity_stream(file_stream(spark, inbox, roster.schema), budget, os.path.join(fresh_dir, "o"), os.path.join(fresh_dir, "c"))
    with pytest.raises(PySparkException, match="NULL grade_level"):
        q.awaitTermination()


def test_new_students_stream_exactly_once(spark, fresh_dir):
    t = dt.datetime(2026, 2, 1)
    rows = [(i, f"F{i}", f"L{i}", "Academy A" if i % 3 else "Nowhere", "K" if i % 4 else "TK", None, t) for i in range(40)]
    rows += rows[:5]  # exact repeats stay repeated
    regs = spark.createDataFrame(rows, REGISTRATIONS + ", registered_at timestamp")
    inbox, sink, ck = (os.path.join(fresh_dir, n) for n in ("inbox", "sink", "ck"))
    os.makedirs(inbox)
    first, second = regs.randomSplit([1.0, 1.0], seed=5)
    _arrive(first, inbox, 2, "first")
    start_new_students_stream(file_stream(spark, inbox, regs.schema, max_files=1), schools(spark), sink, ck).awaitTermination()
    _arrive(second, inbox, 1, "more")
    start_new_students_stream(file_stream(spark, inbox, regs.schema), schools(spark), sink, ck).awaitTermination()
    start_new_students_stream(file_stream(spark, inbox, regs.schema), schools(spark), sink, ck).awaitTermination()
    assert _rows(spark.read.parquet(sink)) == _rows(forecast.new_students(regs, schools(spark)))


def test_intent_counts_stream(spark, fresh_dir):
    roster, _ = capacity_case(spark)
    t = dt.datetime(2026, 2, 1)
    answers = ["Yes", "No", "Maybe", None, "yes", "YES "]
    rows = [(i, 1000 + (i % 250), "n", "K", 1, answers[i % 6], None, "web", t) for i in range(300)]
    intent = spark.createDataFrame(rows + rows[:7], INTENT)
    inbox, out, ck = (os.path.join(fresh_dir, n) for n in ("inbox", "out", "ck"))
    os.makedirs(inbox)
    _arrive(intent, inbox, 3, "answers")
    start_intent_counts_stream(file_stream(spark, inbox, intent.schema, max_files=1), roster, out, ck).awaitTermination()
    start_intent_counts_stream(file_stream(spark, inbox, intent.schema), roster, out, ck).awaitTermination()
    assert _rows(read_latest(spark, out)) == _rows(intent_counts(roster, intent))
