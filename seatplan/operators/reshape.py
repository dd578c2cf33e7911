"""Splitting the wide application export into its two halves.

The export carries application fields and, prefixed ``r_``, the fields of the
linked registration. Both halves are projections of the same rows: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefixed_columns(df: DataFrame, prefix: str = "r_") -> list[str]:
    """Columns whose name starts with ``prefix`` (case-sensitive), in table order."""
    return [c for c in df.columns if c.startswith(prefix)]


def split_registration_columns(df: DataFrame, prefix: str = "r_", key: str | None = None) -> DataFrame:
    """The ``prefix`` columns with the prefix removed once; ``key`` (if given) first,
    unchanged, so the halves can be joined again."""
    cols = [F.col(f"`{c}`").alias(c[len(prefix):]) for c in prefixed_columns(df, prefix)]
    if key is not None:
        cols = [F.col(key)] + cols
    return df.select(*cols)


def split_application_columns(df: DataFrame, prefix: str = "r_") -> DataFrame:
    """Every column that does not start with ``prefix``, names unchanged."""
    drop = set(prefixed_columns(df, prefix))
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def split_by_prefix(df: DataFrame, prefix: str = "r_") -> tuple[DataFrame, DataFrame]:
    """(registration half, application half) of a wide export."""
    return split_registration_columns(df, prefix), split_application_columns(df, prefix)
