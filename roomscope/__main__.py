"""Run one job from the command line.

    python -m roomscope JOB TABLES_DIR [--show N] [--output PATH] [--master URL]

JOB is a function name of ``roomscope.jobs`` (for example ``city_prices`` or
``stream_ingest_feed``).  The result is shown, or written as Parquet to a new
folder at ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from roomscope import jobs
from roomscope.session import build_session


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
        and name != "store_root"
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="roomscope", description="Run a listing analytics job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder with one Parquet dataset per table")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--master", help="Spark master URL; leave unset under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"roomscope-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
