"""Looking up what was true at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatplan.operators.common import school_names
from seatplan.session import work_dir


def as_of(events: DataFrame, changes: DataFrame, key: str, at: str, state: list[str], name: str) -> DataFrame:
    """Add ``name`` to ``events``: the latest of ``changes`` with the same ``key`` at or before ``at``, as a struct.

    Both tables have the columns ``key`` and ``at``. The struct holds ``at`` and
    ``state``; among changes at the same moment the one with the highest state
    counts, NULL being lowest. A NULL key or moment finds nothing.

    One key may hold a large share of all rows, so rows are dealt to tasks in
    ranges of key and moment, and each range starts with the latest change of
    the ranges before it. The ranges are checkpointed, so that a lost executor
    can't change them in between.
    """
    work_dir(events.sparkSession)
    change = F.struct(at, *state)
    latest = changes.where(F.col(key).isNotNull() & F.col(at).isNotNull()).groupBy(key, at).agg(F.max(change).alias("_change"))
    both = latest.withColumn("_event", F.lit(None).cast(events.schema)).unionByName(
        events.select(key, at, F.lit(None).cast(latest.schema["_change"].dataType).alias("_change"), F.struct("*").alias("_event"))
    )
    ranged = both.repartitionByRange(key, at).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy(key, "_range").agg(F.max("_change").alias("_last"))
    carried = ends.select(F.col(key).alias("_k"), F.col("_range").alias("_r"), F.max("_last").over(before).alias("_carried"))
    # Rows of the same moment are peers, so changes at that moment count.
    within = F.max("_change").over(Window.partitionBy(key, "_range").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = ranged.withColumn("_within", within).where(F.col("_event").isNotNull())
    found = found.join(carried, (found[key] == carried["_k"]) & (found["_range"] == carried["_r"]), "left")
    known = F.when(F.col(key).isNotNull() & F.col(at).isNotNull(), F.greatest("_within", "_carried"))
    return found.select("_event.*", known.alias(name))


def survey_school_on_day(responses: DataFrame, roster: DataFrame, schools: DataFrame) -> DataFrame:
    """The school that each student attended on the day of their survey answer, beside the one the answer names."""
    answers = responses.select("response_id", F.col("student_id").alias("student"), F.col("submitted_at").alias("at"), "program_id").dropDuplicates(["response_id"])
    changes = roster.select(F.col("student_number").alias("student"), F.col("changed_at").alias("at"), "year", "grade_level", "school_name")
    found = as_of(answers, changes, "student", "at", ["year", "grade_level", "school_name"], "then")
    return found.join(school_names(schools), "program_id", "left").select(
        "response_id",
        F.col("student").alias("student_id"),
        F.col("at").alias("submitted_at"),
        F.col("then.school_name").alias("school_then"),
        F.col("then.grade_level").alias("grade_then"),
        F.col("then.at").alias("changed_at"),
        F.col("_school").alias("named_school"),
        (F.col("then.school_name") == F.col("_school")).alias("same_school"),
    )
