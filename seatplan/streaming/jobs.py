"""Streaming versions of the capacity report, the survey answer split and the
new-student feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seatplan.functions import fail_if
from seatplan.operators.capacity import budget_grade_rows, derive_capacity_columns
from seatplan.operators.forecast import new_students, roster_rows_per_student
from seatplan.schemas import CAPACITY_SCHEMA

# Results that a republishing stream keeps.
KEPT_RESULTS = 4
PAIRS_SCHEMA = "application_id bigint, student_id bigint, submitted_at timestamp, registration_id bigint, registered_at timestamp"
INTENT_COUNTS_SCHEMA = T.StructType([T.StructField("student_returning", T.StringType()), T.StructField("count", T.LongType())])


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (names matching ``pattern``) as a stream.

    Files are taken oldest first; ``max_files`` bounds the files per batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, interval: str):
    """Process what is there and stop, or keep running with one batch per ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _publish_batch(report: DataFrame, output_path: str, epoch_id: int) -> None:
    """Write one batch's full result, with its ``batch_id``, to one of a few slots of ``output_path``.

    The slots are used in turn, so the output keeps the last ``KEPT_RESULTS``
    results however long the stream runs. Dynamic partition overwrite commits a
    slot only when it is complete and replaces only that slot, so a replayed
    batch rewrites itself and readers never see a half-written result.
    """
    (
        report.withColumn("batch_id", F.lit(epoch_id).cast("long"))
        .withColumn("slot", F.lit(epoch_id % KEPT_RESULTS))
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(output_path)
    )


def read_latest(spark: SparkSession, output_path: str, schema: T.StructType | None = None) -> DataFrame:
    """The result most recently published by a republishing stream at ``output_path``.

    With ``schema``, a stream that has published no row yet gives an empty result.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    published = reader.parquet(output_path)
    latest = published.agg(F.max("batch_id").alias("_latest"))
    return published.join(latest, published["batch_id"] == latest["_latest"], "left_semi").drop("batch_id", "slot")


def start_capacity_stream(
    roster_stream: DataFrame,
    budget: DataFrame,
    output_path: str,
    checkpoint_path: str,
    year: str = "26-27",
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the capacity report of ``year`` at ``output_path`` current as roster rows arrive.

    Roster rows of the year are counted per school and grade in the
    streaming state (one small row per group); after each batch the whole
    report is rebuilt from those counts and the budget, and published
    (read the current one with :func:`read_latest`).
    A roster row of the year with a NULL grade fails the query when it arrives.
    """
    checked = roster_stream.where(
        fail_if((F.col("year") == F.lit(year)) & F.col("grade_level").isNull(), f"roster {year}: a row has a NULL grade_level")
    )
    counts = (
        checked.where(F.col("year") == F.lit(year))
        .groupBy("school_name", "grade_level")
        .agg(F.count(F.lit(1)).alias("student_count"))
    )
    grades = budget_grade_rows(budget, year)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        cond = grades["school_name"].eqNullSafe(batch["school_name"]) & (grades["grade_level"] == batch["grade_level"])
        joined = grades.join(batch, cond, "left").select(
            grades["school_name"], grades["grade_level"], "student_count", "budgeted_enrollment", "program_id"
        )
        _publish_batch(derive_capacity_columns(joined, F.lit(year)).to(CAPACITY_SCHEMA), output_path, epoch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()


def start_intent_counts_stream(
    response_stream: DataFrame,
    roster: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the answer split of rostered respondents at ``output_path`` current.

    Each batch publishes the full split (read
    the current one with :func:`read_latest`).

    The fixed roster is reduced once to rows per student and checkpointed, so
    each batch joins against that small table instead of re-reading the roster.
    """
    per_student = roster_rows_per_student(roster).checkpoint(eager=True)
    answered = response_stream.where(F.col("student_returning").isNotNull()).select("student_id", "student_returning")
    counts = (
        answered.join(per_student, answered["student_id"] == per_student["student_number"], "inner")
        .groupBy("student_returning")
        .agg(F.sum("_roster_rows").alias("count"))
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        _publish_batch(batch, output_path, epoch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()


def start_new_students_stream(
    registration_stream: DataFrame,
    schools: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append each arriving registration, shaped as a new student, to the Parquet folder ``sink_path``.

    The file sink commits each batch in its own log together with the
    checkpoint, so after any stop and restart every input row is in the sink
    exactly once (readers of ``sink_path`` see only committed files).
    """
    shaped = new_students(registration_stream, schools)
    writer = (
        shaped.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now, interval).start()


# Days after an application in which a registration counts as its outcome.
REGISTRATION_DAYS = 60


def start_application_registrations_stream(
    application_stream: DataFrame,
    registration_stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    days: int = REGISTRATION_DAYS,
) -> StreamingQuery:
    """Keep each application paired with the student's first registration within ``days``, whichever arrives first.

    The state holds the ids and times of each student's applications and
    registrations, so nothing is too late to be paired. Each batch writes the
    applications of the students it brought news of, as a folder of its own
    (read the current ones with :func:`read_pairs`); a replayed batch replaces
    its own folder.
    """
    application = F.struct("application_id", "submitted_at").alias("application")
    registration = F.struct("registered_at", "registration_id").alias("registration")
    arrived = application_stream.select("student_id", application).unionByName(
        registration_stream.where("student_id IS NOT NULL AND registration_id IS NOT NULL").select("student_id", registration), allowMissingColumns=True
    )
    known = arrived.groupBy("student_id").agg(F.collect_set("application").alias("applications"), F.collect_set("registration").alias("registrations"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        after = F.col("application.submitted_at")
        in_time = lambda r: r["registered_at"].between(after, after + F.expr(f"INTERVAL '{24 * days}' HOUR"))
        paired = batch.select("student_id", F.explode("applications").alias("application"), "registrations")
        paired = paired.withColumn("_first", F.array_min(F.filter("registrations", in_time)))
        pairs = paired.select("application.application_id", "student_id", "application.submitted_at", "_first.registration_id", "_first.registered_at")
        (
            pairs.withColumn("batch_id", F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output_path)
        )

    writer = known.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()


def read_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    """Each application as the latest batch that wrote it has it."""
    written = spark.read.schema(PAIRS_SCHEMA + ", batch_id bigint").parquet(output_path)
    latest = written.groupBy("application_id").agg(F.max_by(F.struct(*[c for c in written.columns if c not in ("application_id", "batch_id")]), "batch_id").alias("_latest"))
    return latest.select("application_id", "_latest.*")
