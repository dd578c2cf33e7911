"""Lenient number parsing, NaN handling and the fill ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatplan.functions.text import strip_text

# A plain decimal or exponent number: 24, -1.5, 30.9, .5, 1e1. Words, thousands
# separators, inf, nan and Java suffixes such as 6d are rejected before the cast.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Parse text as a number and truncate it toward zero to a BIGINT.

    White space around the text is ignored; anything but a plain decimal or
    exponent number, and any value out of BIGINT range, gives NULL.
    """
    text = strip_text(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double").try_cast("long"))


def has_value(c: Column | str) -> Column:
    """True when a DOUBLE is neither NULL nor NaN (both mean "absent")."""
    return F.nanvl(_col(c), F.lit(None).cast("double")).isNotNull()


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as DOUBLE; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_ratio(c: Column | str, digits: int = 3) -> Column:
    """Round half to even at ``digits`` decimals the way NumPy does: rint(x*10^d)/10^d.

    Spark's round() rounds half up (1/16 -> 0.063) and bround() works on the
    exact decimal value (203/400 -> 0.508); this matches 0.062 and 0.507.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
