"""Publishing results: CSV snapshots, replaced Parquet tables, staged swaps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv_snapshot(df: DataFrame, path: str, file_name: str | None = None, rows: int | None = None) -> bool:
    """Write ``df`` as one CSV file with a header line and no index; skip an empty frame.

    Meant for bounded reports (one row per school and grade): the rows are
    gathered into one task so that the file has exactly one header. With
    ``file_name`` the part file this write produced is renamed to
    ``<path>/<file_name>``, a stable name for downstream readers. ``rows``,
    when the caller already knows it, saves the emptiness check. Returns
    whether a snapshot was written.
    """
    empty = df.isEmpty() if rows is None else rows == 0
    if empty:
        return False
    df.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    if file_name:
        spark = df.sparkSession
        folder, fs = _fs_path(spark, path)
        parts = [st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise OSError(f"expected one CSV part in {path}, found {len(parts)}")
        target, _ = _fs_path(spark, f"{path.rstrip('/')}/{file_name}")
        if not fs.rename(parts[0], target):
            raise OSError(f"could not name the snapshot {file_name} in {path}")
    return True


def overwrite_table(df: DataFrame, path: str, schema: T.StructType, files: int | None = 1) -> None:
    """Replace the Parquet table at ``path`` with ``df`` cast to the declared ``schema``."""
    out = df.to(schema)
    if files:
        out = out.coalesce(files)
    out.write.mode("overwrite").parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``."""
    target, fs = _fs_path(spark, path)
    return fs.exists(target)


def restore_table(spark: SparkSession, path: str) -> bool:
    """Put the newest set-aside copy back if there is no table at ``path``.

    That is the case when :func:`staged_replace` was stopped between its two
    renames. Returns whether a copy was put back.
    """
    target, fs = _fs_path(spark, path.rstrip("/"))
    if fs.exists(target) or not fs.exists(target.getParent()):
        return False
    copies = [s for s in fs.listStatus(target.getParent()) if s.getPath().getName().startswith(f"{target.getName()}.previous-")]
    if not copies:
        return False
    newest = max(copies, key=lambda s: s.getModificationTime())
    if not fs.rename(newest.getPath(), target):
        raise OSError(f"could not restore {path} from {newest.getPath()}")
    return True


def staged_replace(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> str | None:
    """Replace the table at ``path`` only once the new copy is completely written.

    The copy is written next to ``path`` and then renamed into place; the old
    table is renamed aside, never deleted, and its new location returned (None
    when there was no old table). A stop before the rename leaves the old
    table untouched; after a stop between the renames, :func:`restore_table`
    puts it back.
    """
    token = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{token}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    target, fs = _fs_path(spark, path)
    staged, _ = _fs_path(spark, staging)
    previous = None
    if fs.exists(target):
        previous = f"{path.rstrip('/')}.previous-{token}"
        aside, _ = _fs_path(spark, previous)
        if not fs.rename(target, aside):
            raise OSError(f"could not move {path} aside")
    if not fs.rename(staged, target):
        raise OSError(f"could not move the new copy into {path}; the old table is at {previous}")
    return previous
