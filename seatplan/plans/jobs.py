"""Jobs that read, check and publish: the hourly capacity refresh, the yearly
budget load and the one-time budget-year migration.

Each job validates before it writes. The result to publish is first made
durable with a reliable ``checkpoint()`` (in the cluster's shared checkpoint
folder), which both cuts the lineage - so a job can safely replace the table
it read - and makes every later write reuse the same computed rows instead of
recomputing them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatplan.operators import budget as budget_ops
from seatplan.operators.capacity import capacity_history, capacity_report
from seatplan.operators.common import validate_schools
from seatplan.schemas import BUDGET_SCHEMA, CAPACITY_SCHEMA
from seatplan.session import work_dir
from seatplan.sources.grid import tab_rows
from seatplan.sources.sinks import overwrite_table, restore_table, staged_replace, table_exists, write_csv_snapshot

# Partition column of stored budget tables.
YEAR_KEY = "year_key"

log = logging.getLogger("seatplan")

# Name of the CSV file inside the snapshot folder.
SNAPSHOT_FILE = "budgeted_enrollment_capacity.csv"


@dataclass(frozen=True)
class RefreshResult:
    year: str
    rows: int
    students: int
    seats: int
    checksum: object
    snapshot_written: bool
    snapshot_path: str
    table_path: str


def _checksum():
    """Order-free content fingerprint of capacity rows: the sum of row hashes."""
    row_hash = F.xxhash64(*CAPACITY_SCHEMA.fieldNames()).cast("decimal(20,0)")
    return F.coalesce(F.sum(row_hash), F.lit(0).cast("decimal(30,0)"))


def _report_totals(report: DataFrame):
    zero = F.lit(0).cast("long")
    return report.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("student_count"), zero).alias("students"),
        F.coalesce(F.sum("budgeted_enrollment"), zero).alias("seats"),
        _checksum().alias("checksum"),
    ).first()


def refresh_capacity(
    roster: DataFrame,
    budget: DataFrame,
    snapshot_path: str,
    table_path: str,
    year: str = "26-27",
    audit_path: str | None = None,
) -> RefreshResult:
    """Build the year's capacity report, check it, and publish it twice.

    1. The report is computed and checkpointed; a NULL roster grade or NULL
       seats raise here, before anything is written.
    2. A CSV snapshot (one header line, no index) is written as
       ``<snapshot_path>/budgeted_enrollment_capacity.csv`` unless the
       report is empty.
    3. The table at ``table_path`` is replaced with the declared 8 columns,
       also when the report is empty.
    4. Rows, students and seats are logged; with ``audit_path`` an audit
       record of the run is appended there.
    """
    work_dir(roster.sparkSession)
    report = capacity_report(roster, budget, year).checkpoint(eager=True)
    totals = _report_totals(report)
    written = write_csv_snapshot(report.to(CAPACITY_SCHEMA), snapshot_path, SNAPSHOT_FILE, rows=totals["rows"])
    overwrite_table(report, table_path, CAPACITY_SCHEMA)
    log.info(
        "published %s to %s (%s); CSV snapshot: %s",
        year,
        table_path,
        ", ".join(f"{name}={totals[name]}" for name in ("rows", "students", "seats")),
        snapshot_path if written else "none, the report is empty",
    )
    result = RefreshResult(
        year, totals["rows"], totals["students"], totals["seats"], totals["checksum"], written, snapshot_path, table_path
    )
    if audit_path:
        published = roster.sparkSession.read.schema(CAPACITY_SCHEMA).parquet(table_path)
        write_upload_audit(published, result, audit_path)
    return result


def upload_audit_record(published: DataFrame, result: RefreshResult) -> DataFrame:
    """One audit row describing a published capacity snapshot.

    ``published`` is the table as read back after the write, so the figures
    vouch for what was written, not for what the job meant to write; a
    checksum differing from ``result.checksum`` would reveal a bad write.
    """
    zero = F.lit(0).cast("long")
    return published.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("student_count"), zero).alias("students"),
        F.coalesce(F.sum("budgeted_enrollment"), zero).alias("budgeted_seats"),
        F.count(F.when(F.col("seats_remaining") < 0, F.lit(1))).alias("over_budget_rows"),
        F.count(F.when(F.col("percent_of_seats_filled").isNull(), F.lit(1))).alias("zero_budget_rows"),
        _checksum().alias("checksum"),
    ).select(
        F.current_timestamp().alias("published_at"),
        F.lit(result.year).alias("year"),
        "rows",
        "students",
        "budgeted_seats",
        "over_budget_rows",
        "zero_budget_rows",
        "checksum",
        F.lit(result.snapshot_written).alias("snapshot_written"),
        F.lit(result.snapshot_path).alias("snapshot_path"),
        F.lit(result.table_path).alias("table_path"),
    )


def write_upload_audit(published: DataFrame, result: RefreshResult, audit_path: str) -> None:
    """Append the audit record of one published snapshot to ``audit_path``."""
    upload_audit_record(published, result).coalesce(1).write.mode("append").parquet(audit_path)


def load_budget_year(
    grid: DataFrame,
    schools: DataFrame,
    table_path: str,
    load_year: str = "26-27",
    prior_year: str = "25-26",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Extract the budget workbooks and replace ``load_year`` in the budget table at ``table_path``.

    Checks every listed tab and header first and rejects an empty extract, so
    a failure writes nothing. Untagged rows get ``prior_year``; other years
    keep their rows. Returns rows and grade-level seats per year afterwards.

    * ``stored=None`` updates the year-partitioned table in place: it is
      migrated first if it still holds untagged rows or was partitioned by the
      year itself, then only the load year's partition is rewritten (dynamic partition
      overwrite, committed by Spark from a staging folder).
    * With ``stored`` (for instance an unpartitioned legacy table), a complete
      new table is built from it and swapped in at ``table_path`` once it is
      fully written.

    Either way a rerun after a stop gives the same table.
    """
    spark = grid.sparkSession
    work_dir(spark)
    # Raises on repeated school keys, a missing tab or a missing header before
    # anything is computed or written.
    validate_schools(schools)
    extract = budget_ops.extract_budget_grid(grid, schools, load_year).to(BUDGET_SCHEMA).checkpoint(eager=True)
    if extract.isEmpty():
        raise ValueError(f"budget extract for {load_year} is empty; nothing was written")
    if stored is None:
        restore_table(spark, table_path)
        current = read_budget_table(spark, table_path)
        keyed = YEAR_KEY in spark.read.parquet(table_path).columns
        if not keyed or current.where(F.col("year").isNull() | F.isnan("grade")).limit(1).count() > 0:
            migrate_budget_table(current, table_path, prior_year)
        # Written from the extract's own partitions: the year's rows grow with
        # the number of workbooks, so they are not funnelled into one task.
        writer = with_year_key(extract).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(YEAR_KEY).parquet(table_path)
    else:
        table = budget_ops.replace_year(stored, extract, load_year, prior_year)
        previous = staged_replace(spark, with_year_key(table.to(BUDGET_SCHEMA)), table_path, partition_by=[YEAR_KEY])
        if previous:
            log.info("budget table replaced; previous copy kept at %s", previous)
    report = budget_ops.budget_by_year(read_budget_table(spark, table_path))
    for row in report.collect():
        log.info("budget %s: %s rows, %s grade-level seats", row["year"], row["n"], row["grade_budget"])
    return report


def migrate_budget_table(stored: DataFrame, table_path: str, prior_year: str = "25-26") -> DataFrame:
    """One-time migration: add the year column if missing and tag untagged rows.

    The migrated copy is complete before it replaces the table at
    ``table_path`` (which may be where ``stored`` was read from).
    """
    spark = stored.sparkSession
    migrated = budget_ops.backfill_budget_years(stored, prior_year).to(BUDGET_SCHEMA)
    staged_replace(spark, with_year_key(migrated), table_path, partition_by=[YEAR_KEY])
    return read_budget_table(spark, table_path)


def with_year_key(table: DataFrame) -> DataFrame:
    """Add the partition key of a stored budget table.

    Partitions can't tell an empty year from a missing one, so ``year`` stays
    in the files and the key is never empty.
    """
    return table.withColumn(YEAR_KEY, F.concat(F.lit("y"), "year"))


def read_budget_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a stored budget table in its declared column order.

    The schema is given explicitly, so ``year`` labels stay text.
    """
    return spark.read.schema(BUDGET_SCHEMA).parquet(table_path).select(*BUDGET_SCHEMA.fieldNames())


def newest_workbook(exports: DataFrame) -> DataFrame:
    """The downloaded tabs of the workbook exported last (of equals, the last by name), each once."""
    newest = exports.agg(F.max(F.struct("exported_at", "workbook")).alias("newest")).first()["newest"]
    if newest is None:
        raise ValueError("there is no downloaded workbook")
    return exports.where(F.col("workbook") == newest["workbook"]).dropDuplicates(["workbook", "tab"])


def roll_over_year(
    exports: DataFrame,
    schools: DataFrame,
    stored: DataFrame,
    roster: DataFrame,
    folder: str,
    new_year: str = "26-27",
    prior_year: str = "25-26",
) -> DataFrame:
    """Start ``new_year``: load its budget, keep the prior year's capacity report, publish the new one.

    ``exports`` holds the CSV text of each downloaded tab; the newest workbook
    is loaded. All checks - tabs, headers, the rules of the capacity report -
    come before the first write. Then ``folder`` gets three tables:

    * ``budgeted_enrollment``: ``stored`` with ``new_year`` replaced and
      untagged rows put into ``prior_year``; not written again if unchanged;
    * ``capacity_<prior_year>``: the prior year's report, written once and
      left alone by later runs;
    * ``budgeted_enrollment_capacity``: the new year's report alone.

    Returns both reports as they are over this budget.
    """
    spark = exports.sparkSession
    work_dir(spark)
    validate_schools(schools)
    grid = tab_rows(newest_workbook(exports))
    extract = budget_ops.extract_budget_grid(grid, schools, new_year).to(BUDGET_SCHEMA).checkpoint(eager=True)
    if extract.isEmpty():
        raise ValueError(f"budget extract for {new_year} is empty; nothing was written")
    budget = budget_ops.replace_year(stored, extract, new_year, prior_year).to(BUDGET_SCHEMA).checkpoint(eager=True)
    live = capacity_report(roster, budget, new_year).to(CAPACITY_SCHEMA).checkpoint(eager=True)
    of_prior = F.col("year") == F.lit(prior_year)
    prior = capacity_history(roster.where(of_prior), budget.where(of_prior)).to(CAPACITY_SCHEMA).checkpoint(eager=True)

    budget_path = f"{folder}/budgeted_enrollment"
    restore_table(spark, budget_path)
    if not table_exists(spark, budget_path) or not _same_rows(read_budget_table(spark, budget_path), budget):
        staged_replace(spark, with_year_key(budget), budget_path, partition_by=[YEAR_KEY])
    frozen_path = f"{folder}/capacity_{prior_year}"
    if not table_exists(spark, frozen_path):
        staged_replace(spark, prior, frozen_path)
    overwrite_table(live, f"{folder}/budgeted_enrollment_capacity", CAPACITY_SCHEMA)
    return live.unionByName(prior)


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, each as often."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
