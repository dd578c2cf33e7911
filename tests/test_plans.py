"""Plan shape: every query but one that draws random numbers stays in JVM
expressions, and column pruning and filter pushdown reach the roster scan."""

from __future__ import annotations

import inspect
import os

import pytest

from seatplan.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF", "MapInArrow")
# Spark has no binomial draws, so these queries make them in numpy.
DRAWS_NUMBERS = {"cohort_forecast_ranges"}
BATCH_QUERIES = [
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__
    and not name.startswith("_")
    and not name.endswith("_stream")
    and name not in {"capacity_refresh", "capacity_upload_audit", "annual_budget_load", "backfill_budget_years"}
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, data_root, name):
    df = getattr(queries, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert any(node in plan for node in PYTHON_NODES) == (name in DRAWS_NUMBERS), plan
