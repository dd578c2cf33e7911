"""Grade vocabularies and their column expressions.

Three sources write grades three ways, and they disagree on ``K``:

* budget workbooks: labels below, else any plain number (truncated);
* the return-intent survey: labels below only, with ``K`` taken as grade 1;
* registrations: only ``TK`` and ``K`` are rewritten, other text is kept.

Grades run from -1 (TK) through 0 (K) to 12. The vocabularies are parameters
of the functions, so a corrected vocabulary can be passed in.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatplan.functions.numbers import parse_number
from seatplan.functions.text import strip_text

# Grade labels used in budget workbook tabs, matched after trimming, case-sensitive.
BUDGET_GRADE_LABELS: dict[str, int] = {
    "TK": -1,
    "K": 0,
    "Kinder.": 0,
    "Kindergarten": 0,
    "1": 1,
    "1st Grade": 1,
    "2": 2,
    "2nd Grade": 2,
    "3": 3,
    "3rd Grade": 3,
    "4": 4,
    "4th Grade": 4,
    "5": 5,
    "5th Grade": 5,
    "6": 6,
    "6th Grade": 6,
    "7": 7,
    "7th Grade": 7,
    "8": 8,
    "8th Grade": 8,
    "9": 9,
    "9th Grade": 9,
    "10": 10,
    "10th Grade": 10,
    "11": 11,
    "11th Grade": 11,
    "12": 12,
    "12th Grade": 12,
}

# Current-grade labels of the return-intent survey, matched exactly.
# "K" maps to 1 while "Kindergarten" maps to 0; this is the survey job's rule.
SURVEY_GRADE_LABELS: dict[str, int] = {
    "TK": -1,
    "K": 1,
    "Kindergarten": 0,
    "1st Grade": 1,
    "2nd Grade": 2,
    "3rd Grade": 3,
    "4th Grade": 4,
    "5th Grade": 5,
    "6th Grade": 6,
    "7th Grade": 7,
    "8th Grade": 8,
    "9th Grade": 9,
    "10th Grade": 10,
    "11th Grade": 11,
    "12th Grade": 12,
}

# Registration grades rewritten to numbers-as-text; any other value is kept.
REGISTRATION_GRADE_LABELS: dict[str, str] = {
    "TK": "-1",
    "K": "0",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_label(c: Column | str, vocabulary: Mapping[str, object]) -> Column:
    """Look ``c`` up in ``vocabulary`` (a literal map); a miss or NULL gives NULL."""
    pairs = []
    for key, value in vocabulary.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL or for text that is empty after trimming white space."""
    col = _col(c)
    return col.isNull() | (strip_text(col) == "")


def budget_grade(label: Column | str, vocabulary: Mapping[str, int] = BUDGET_GRADE_LABELS) -> Column:
    """Grade of a budget-tab label: a known label, else a number truncated toward
    zero (``6.9`` -> 6, ``2026`` stays), else NULL. Blank labels give NULL."""
    text = strip_text(_col(label))
    return F.coalesce(map_label(text, vocabulary).cast("long"), parse_number(text))


def survey_grade(label: Column | str, vocabulary: Mapping[str, int] = SURVEY_GRADE_LABELS) -> Column:
    """Grade of an exact survey label; any other text, or NULL, gives NULL."""
    return map_label(label, vocabulary).cast("long")


def registration_grade(label: Column | str, vocabulary: Mapping[str, str] = REGISTRATION_GRADE_LABELS) -> Column:
    """Rewrite exact ``TK``/``K`` to ``-1``/``0``; keep every other value as it is."""
    col = _col(label)
    return F.coalesce(map_label(col, vocabulary), col)
