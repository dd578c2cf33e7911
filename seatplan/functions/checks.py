"""Fail-fast checks that survive lazy evaluation.

Catalyst removes a projected column nobody reads, and with it any error the
column would raise. These helpers therefore place the check inside a filter or
inside a value that the result keeps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fail_if(condition: Column, message: Column | str) -> Column:
    """A predicate for ``where``: true, or a raised error when ``condition`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(F.lit(True))


def value_or_fail(value: Column, message: Column | str) -> Column:
    """``value``, or a raised error where it is NULL."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(value.isNull(), F.raise_error(msg)).otherwise(value)
