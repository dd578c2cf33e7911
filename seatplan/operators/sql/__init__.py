"""Expected-result SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file reads the stored tables as views named after them
(``roster_rows``, ``budget_rows``, ...). The test suite runs them in DuckDB and
compares the result with the Spark job's, row multiset against row multiset.
They state results, not plans: the Spark jobs are free to compute differently.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
