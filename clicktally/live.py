"""Run the counting job until it is stopped.

    python -m clicktally.live TOPICS GROUP WORK_DIR CELLS (--brokers HOSTS | --archive FOLDER [--max-file-age 30d])

TOPICS is a comma-separated list and GROUP the consumer group; WORK_DIR, on
shared storage, keeps the job's state and, in its folder ``counters``, the
counter tables, which ``clicktally.lookup`` reads at any time; CELLS is the
Parquet table of counters stored before the job first ran.  The job remembers
the archive's files for the age given, and skips files that come later still.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clicktally.session import configure
from clicktally.sources.logs import DEFAULT_MAX_FILE_AGE
from clicktally.sources.tables import COUNTER_CELLS
from clicktally.streaming import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clicktally.live", description=__doc__.splitlines()[0])
    for name in ("topics", "group", "work_dir", "cells"):
        parser.add_argument(name)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers")
    source.add_argument("--archive")
    parser.add_argument("--max-file-age", default=DEFAULT_MAX_FILE_AGE)
    args = parser.parse_args(argv)
    if not args.topics.strip(" ,") or not args.group.strip():
        parser.error("TOPICS and GROUP must not be empty")
    spark = configure(SparkSession.builder.appName(f"clicktally-{args.group}").getOrCreate())
    cells = spark.read.schema(COUNTER_CELLS).parquet(args.cells)
    jobs.start_click_counters(
        spark, args.work_dir, args.topics, args.group, cells,
        archive_path=args.archive, bootstrap_servers=args.brokers, max_file_age=args.max_file_age,
    ).awaitTermination()


if __name__ == "__main__":
    main()
