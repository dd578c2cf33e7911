"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation; none is a Python UDF."""

from seatplan.functions.checks import fail_if, value_or_fail
from seatplan.functions.grades import (
    BUDGET_GRADE_LABELS,
    REGISTRATION_GRADE_LABELS,
    SURVEY_GRADE_LABELS,
    budget_grade,
    is_blank,
    map_label,
    registration_grade,
    survey_grade,
)
from seatplan.functions.numbers import has_value, parse_number, round_ratio, safe_ratio
from seatplan.functions.text import full_name, strip_text

__all__ = [
    "BUDGET_GRADE_LABELS",
    "REGISTRATION_GRADE_LABELS",
    "SURVEY_GRADE_LABELS",
    "budget_grade",
    "fail_if",
    "full_name",
    "has_value",
    "is_blank",
    "map_label",
    "parse_number",
    "registration_grade",
    "round_ratio",
    "safe_ratio",
    "strip_text",
    "survey_grade",
    "value_or_fail",
]
