"""Run one job from the command line and write its result.

    python -m clicktally JOB TABLE_FOLDER OUTPUT [--format parquet|json|csv]

JOB is any job of ``clicktally.plans`` (for example ``daily_course_clicks``);
TABLE_FOLDER holds ``<table>.parquet`` inputs; the result is written to
OUTPUT.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicktally.plans import clicks, counters, streams, topics, visitors
from clicktally.session import configure


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plans modules: functions of (spark, folder)."""
    found = {}
    for module in (clicks, topics, counters, streams, visitors):
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or func.__module__ != module.__name__:
                continue
            params = list(inspect.signature(func).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = func
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clicktally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("JOB, TABLE_FOLDER and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = configure(spark or SparkSession.builder.appName(f"clicktally-{args.job}").getOrCreate())
    result = available[args.job](spark, args.folder)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
