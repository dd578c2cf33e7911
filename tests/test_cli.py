"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from seatplan.__main__ import main


def test_runs_a_query_and_writes_it(spark, data_root, fresh_dir):
    out = os.path.join(fresh_dir, "by_year")
    main(["budget_by_year", "--tables", os.path.join(data_root, "sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert {r.year for r in rows} == {None, "24-25", "25-26", "26-27"}


def test_rejects_an_option_the_query_does_not_take(capsys):
    with pytest.raises(SystemExit):
        main(["roster_quality_by_year", "--tables", "/nowhere", "--year", "25-26"])
    assert "does not take --year" in capsys.readouterr().err
