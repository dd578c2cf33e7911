"""Randomized checks of the number and grade parsers against a plain Python
statement of the same rules, run as one Spark job per batch of inputs."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatplan.functions import BUDGET_GRADE_LABELS, budget_grade, parse_number

PLAIN_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
EDGE_SPACE = " \t  \n"


def expected_number(text):
    if text is None:
        return None
    s = text.strip(EDGE_SPACE)
    if not PLAIN_NUMBER.fullmatch(s):
        return None
    v = float(s)
    if math.isinf(v) or not (-(2**63) <= math.trunc(v) < 2**63):
        return None
    return math.trunc(v)


def expected_grade(text):
    s = text.strip(EDGE_SPACE) if text is not None else None
    if s is None:
        return None
    if s in BUDGET_GRADE_LABELS:
        return BUDGET_GRADE_LABELS[s]
    return expected_number(s)


number_like = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{1,6}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?\Z"),
    st.from_regex(r"\A\.[0-9]{1,3}\Z"),
    st.sampled_from(["1,200", "n/a", "inf", "nan", "6d", "1_0", "", "Total", "0x10", "--1", "1e", "e5", "+", "."]),
    st.sampled_from(sorted(BUDGET_GRADE_LABELS)),
    st.none(),
)
padded = st.tuples(st.sampled_from(["", " ", "\t", " "]), number_like, st.sampled_from(["", " ", " "])).map(
    lambda t: None if t[1] is None else t[0] + t[1] + t[2]
)


@settings(max_examples=25, deadline=None)
@given(st.lists(padded, min_size=1, max_size=60))
def test_parsers_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))
    rows = df.select(parse_number(F.col("v")).alias("n"), budget_grade(F.col("v")).alias("g")).collect()
    assert [r.n for r in rows] == [expected_number(v) for v in values]
    assert [r.g for r in rows] == [expected_grade(v) for v in values]
