"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatplan.session import work_dir

# Largest lookup (school dimension and the like) sent whole to every task.
# A network has tens to a few thousand programs; above this bound the join
# falls back to a shuffle join, which AQE may still turn into a broadcast.
MAX_BROADCAST_ROWS = 100_000


def is_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows just now.

    The check reads at most ``max_rows + 1`` rows (Parquet answers it from the
    footers for a plain table scan), so it stays cheap however large ``df`` is.
    A table may grow between two jobs of one session, so no answer is kept.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bounded_by: DataFrame | None = None) -> DataFrame:
    """Mark a lookup table for broadcast once its row count is shown to be bounded.

    ``bounded_by`` names a table that ``df`` was derived from by projections,
    filters or groupings only (never more rows than it); its bound is checked
    instead, so every lookup cut from one dimension shares a single check.
    """
    return F.broadcast(df) if is_bounded(df if bounded_by is None else bounded_by, max_rows) else df


def school_names(schools: DataFrame) -> DataFrame:
    """program_id -> school acronym."""
    return lookup(schools.select("program_id", F.col("school").alias("_school")), bounded_by=schools)


def destinations(schools: DataFrame) -> DataFrame:
    """Destination label (the name families write for a next school) -> program."""
    # Labels are not promised unique; like a dict, keep one program per label
    # (the smallest id) so the lookup never multiplies rows.
    return lookup(
        schools.where(F.col("destination_label").isNotNull())
        .groupBy(F.col("destination_label").alias("_destination"))
        .agg(
            F.min("program_id").alias("_dest_program_id"),
            F.min_by("school", "program_id").alias("_dest_school"),
        ),
        bounded_by=schools,
    )


# Most copies a single task emits for one input row in repeat_rows.
REPEAT_CHUNK = 4096


def repeat_rows(df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts over tasks.

    A count is cut into chunks of at most ``chunk`` copies; the chunk rows are
    spread evenly before the copies are made, so one row with a huge
    count does not leave one task writing all of its copies.
    """
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))))
    spread = chunks.hint("rebalance")
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop("_chunk", "_copy")


def number_rows(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 1 in ``order``, which must leave no ties.

    A group may hold a large share of all rows, so it isn't sorted in one task:
    the rows are dealt to tasks in ranges, and each range goes on from the
    counts of those before it. The ranges are checkpointed, so that a lost
    executor can't change them in between.
    """
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_range").alias("_r"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    same = F.col("_range") == F.col("_r")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    within = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order))
    numbered = ranged.withColumn(name, within).join(starts, same)
    return numbered.withColumn(name, (F.col(name) + F.col("_start")).cast("long")).select(*df.columns, name)


def validate_schools(schools: DataFrame, keys=("program_id", "school", "full_name", "tab")) -> None:
    """Raise when a lookup key of the school dimension repeats or is NULL.

    A repeated key would multiply every row joined to it. One aggregate over
    the (bounded) dimension checks all keys; only when one fails are its
    offending values gathered, at most five per key.
    """
    keys = list(keys)
    totals = schools.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(k).alias(f"_filled_{k}") for k in keys],
        *[F.count_distinct(k).alias(f"_distinct_{k}") for k in keys],
    ).first()
    suspect = [k for k in keys if not (totals["_rows"] == totals[f"_filled_{k}"] == totals[f"_distinct_{k}"])]
    problems = []
    for key in suspect:
        bad = (
            schools.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col(key).isNull() | (F.col("n") > 1))
            .limit(5)
            .collect()
        )
        problems += [f"{key}={row[key]!r} x{row['n']}" for row in bad]
    if problems:
        raise ValueError("school dimension has repeated or NULL keys: " + ", ".join(problems))
