"""Helpers for whole tables of rows: free column names, fixed copies, global row numbers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatplan.session import work_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` bears it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def require(df: DataFrame, *columns: str) -> None:
    """Fail with the names of the columns that ``df`` lacks."""
    if missing := [c for c in columns if c not in df.columns]:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later jobs read the same rows."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder under the work folder and read back; for tables that a loop joins again and again.

    A checkpoint keeps the estimated size, which every join multiplies, until
    planning takes longer than the work. Files have their real size.
    """
    path = f"{work_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """A 64-bit hash of a row's values, the same in every run. Map columns don't count."""

    def hashable(kind: T.DataType) -> bool:
        if isinstance(kind, T.ArrayType):
            return hashable(kind.elementType)
        if isinstance(kind, T.StructType):
            return all(hashable(f.dataType) for f in kind.fields)
        return not isinstance(kind, (T.MapType, T.VariantType))

    return F.xxhash64(F.lit(seed), *[df[f"`{f.name}`"] for f in df.schema.fields if hashable(f.dataType)])


def number_rows(df: DataFrame, name: str, order_by: list[Column] | None = None) -> tuple[DataFrame, int]:
    """Add the global row number 0 .. n-1 as ``name``; returns the table and n.

    Rows are ordered by ``order_by``, by default by a hash of their values, so
    the numbers depend on the rows and not on files or partitions; equal rows
    may swap. The rows are range-partitioned with a random last key, so that
    equal ones spread over tasks, and checkpointed; only one count per
    partition comes to the driver.
    """
    part, place, salt, key = (free_name(df, f"_{x}_of_row") for x in ("part", "place", "salt", "key"))
    keyed = df if order_by else df.withColumn(key, row_hash(df))
    order = [*(order_by or [F.col(key)]), F.col(salt)]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fixed = materialize(
        keyed.withColumn(salt, F.rand(7))
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .drop(salt, key)
        .withColumn(part, F.spark_partition_id())
        .withColumn(place, F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )
    counts = {r[0]: r[1] for r in fixed.groupBy(part).count().collect()}
    starts, total = [0] * (max(counts, default=0) + 1), 0
    for i in sorted(counts):
        starts[i], total = total, total + counts[i]
    start = F.element_at(F.lit(starts).cast("array<bigint>"), F.col(part) + 1)
    return fixed.withColumn(name, start + F.col(place)).drop(part, place), total
