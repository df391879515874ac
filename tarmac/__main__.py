"""Command line: run one job over a folder of raw tables.

    python -m tarmac --list
    python -m tarmac airline_performance /data/flights_raw --show 20
    python -m tarmac batch_elt /data/flights_raw
    python -m tarmac route_delay_summary /data/flights_raw --output /data/reports/routes

With ``--output`` the result is written as Parquet (overwrite) instead of
shown.  Session settings come from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tarmac import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the raw tables as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in found or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    result = found[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
