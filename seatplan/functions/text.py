"""Text cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, no-break spaces, ...). Spark's
# trim() only removes ASCII spaces, which spreadsheet exports often defeat.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; NULL stays NULL."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_SPACE, "")


def full_name(last: Column | str, first: Column | str) -> Column:
    """``last, first``, NULL when either part is NULL; parts are not trimmed."""
    return F.concat(F.col(last) if isinstance(last, str) else last, F.lit(", "), F.col(first) if isinstance(first, str) else first)
