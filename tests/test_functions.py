"""Hand-worked cases for the column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatplan.functions import (
    budget_grade,
    full_name,
    is_blank,
    parse_number,
    registration_grade,
    round_ratio,
    safe_ratio,
    strip_text,
    survey_grade,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_budget_grade_labels_and_numbers(spark):
    cases = {
        "TK": -1,
        "-1.5": -1,
        "K": 0,
        "\tKinder.\t": 0,
        "Kindergarten": 0,
        "6": 6,
        "6.0": 6,
        "6.9": 6,
        "6th Grade": 6,
        " 7 ": 7,
        "1e1": 10,
        "2026": 2026,
        "12th Grade": 12,
    }
    assert _one_col(spark, list(cases), budget_grade) == list(cases.values())


@pytest.mark.parametrize("label", [None, "", "k", "Total", "True", "6d", "nan", "inf", "1,200", "1_0", "Grade 3"])
def test_budget_grade_rejects_junk(spark, label):
    assert _one_col(spark, [label], budget_grade) == [None]


def test_parse_number_truncates_toward_zero(spark):
    values = ["24", "30.9", "-2.7", " 12 ", ".5", "5.", "1,200", "n/a", "", None, " 42 ", "9e99"]
    assert _one_col(spark, values, parse_number) == [24, 30, -2, 12, 0, 5, None, None, None, None, 42, None]


def test_strip_text_removes_unicode_white_space(spark):
    assert _one_col(spark, ["\t a b  ", " x　", None], strip_text) == ["a b", "x", None]


def test_is_blank(spark):
    assert _one_col(spark, [None, "", " \t", "x"], is_blank) == [True, True, True, False]


def test_survey_grade_vocabulary_is_exact(spark):
    values = ["TK", "K", "Kindergarten", "1st Grade", "12th Grade", "5", "k", " K", None]
    assert _one_col(spark, values, survey_grade) == [-1, 1, 0, 1, 12, None, None, None, None]


def test_registration_grade_rewrites_only_tk_and_k(spark):
    values = ["TK", "K", " K", "Kindergarten", "7", None]
    assert _one_col(spark, values, registration_grade) == ["-1", "0", " K", "Kindergarten", "7", None]


def test_round_ratio_is_half_even_like_numpy(spark):
    df = spark.createDataFrame([(1, 16), (203, 400), (3, 2), (1, 0), (0, 30)], "a long, b long")
    got = [r[0] for r in df.select(round_ratio(safe_ratio("a", "b"))).collect()]
    assert got == [0.062, 0.507, 1.5, None, 0.0]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Doe", "Sam"), ("Roe", None), (None, "Kit"), (" Poe", "Al ")], "l string, f string")
    assert [r[0] for r in df.select(full_name("l", "f")).collect()] == ["Doe, Sam", None, None, " Poe, Al "]
