"""Work-folder keys: stable per job, inputs and library version."""

from __future__ import annotations

from seatplan import __version__
from seatplan.session import scoped_path, work_dir


def test_scoped_paths_are_stable_and_distinct(spark):
    base = work_dir(spark)
    a = scoped_path(spark, "capacity_refresh", "/data/a", "26-27")
    assert a == scoped_path(spark, "capacity_refresh", "/data/a", "26-27")
    assert a != scoped_path(spark, "capacity_refresh", "/data/b", "26-27")
    assert a != scoped_path(spark, "capacity_refresh", "/data/a", "25-26")
    assert a.startswith(base) and f"v{__version__}" in a
