"""Run one job from the command line and write its result as Parquet.

    python -m stargaze JOB TABLES_DIR OUTPUT [--mode overwrite]

TABLES_DIR holds the review tables as <name>.parquet; OUTPUT is where the
job's result is written. ``python -m stargaze --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stargaze.plans import cleaning, evaluation, features, landing, models, products, reports

_MODULES = [reports, products, cleaning, landing, evaluation, features, models]


def jobs() -> dict:
    """Every public (spark, tables_dir) job of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stargaze", description="Run a review analytics job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--mode", default="errorifexists", help="Parquet save mode of the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a known JOB, TABLES_DIR and OUTPUT (see --list)")
    spark = SparkSession.builder.appName(f"stargaze-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
