"""Run one seat-planning query over a folder of stored tables.

    python -m seatplan capacity_report --tables /data/warehouse --show 20
    python -m seatplan capacity_refresh --tables /data/warehouse
    python -m seatplan enrollment_forecast --tables /data/warehouse --out /data/out/forecast
    python -m seatplan capacity_history --tables /data/warehouse --show 50
    python -m seatplan capacity_report --tables /data/warehouse --year 25-26

On a cluster, submit the same module with spark-submit; the session then takes
its master and settings from the submit command, and ``spark.checkpoint.dir``
must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from seatplan.plans import queries
from seatplan.session import build_session


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    jobs = available()
    parser = argparse.ArgumentParser(
        prog="python -m seatplan",
        description=__doc__.splitlines()[0],
        epilog="queries: " + ", ".join(sorted(jobs)),
    )
    parser.add_argument("query", choices=sorted(jobs), metavar="query", help="one of the queries listed below")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--year", help="academic year label such as 26-27, for year-bound queries")
    parser.add_argument("--prior-year", help="year given to untagged budget rows, for budget loads")
    args = parser.parse_args(argv)
    fn = jobs[args.query]
    accepted = inspect.signature(fn).parameters
    options = {k: v for k, v in (("year", args.year), ("prior_year", args.prior_year)) if v is not None}
    unknown = [k for k in options if k not in accepted]
    if unknown:
        parser.error(f"{args.query} does not take {', '.join('--' + k.replace('_', '-') for k in unknown)}")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master)
    result = fn(spark, args.tables, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
