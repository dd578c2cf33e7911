"""Reading the stored tables of a seat-planning warehouse folder.

Each table is Parquet at ``<tables_dir>/<name>.parquet`` (a file or a folder of
parts). Reading is lazy: Catalyst prunes unused columns and pushes filters such
as ``year = '26-27'`` into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seatplan.schemas import REQUIRED_COLUMNS, require_columns


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table and check that it has the columns the jobs use."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return require_columns(df, REQUIRED_COLUMNS.get(name, ()), name)


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]
