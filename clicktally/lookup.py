"""Print click counts from the counter tables, also while the live job runs.

    python -m clicktally.lookup STORE (course | search) KEY...

STORE is the folder ``counters`` in the live job's work folder.  A KEY is
``yyyyMMdd_course`` or ``yyyyMMdd_host_course``.  Each key is printed with its
current total: 0 if it was never clicked, ``-`` if its value is not a counter.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clicktally.functions import cells as C
from clicktally.operators import counters as K
from clicktally.session import configure
from clicktally.sources import counter_store as CS

TABLES = {"course": C.COURSE_TABLE, "search": C.SEARCH_TABLE}


def counts(spark: SparkSession, store: str, table: str, keys: list[str]) -> dict[str, int | None]:
    """The total of each key; only the files of the keys' days are read."""
    cells = CS.read_cells(spark, store, {CS.day_of(key) for key in keys}.__contains__)
    probes = spark.createDataFrame([(i, table, key) for i, key in enumerate(keys)], "probe_id int, table_name string, row_key string")
    return {r.row_key: r.click_count for r in K.lookup_counts(probes, cells, table).orderBy(F.col("probe_id")).collect()}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clicktally.lookup", description=__doc__.splitlines()[0])
    parser.add_argument("store")
    parser.add_argument("table", choices=TABLES)
    parser.add_argument("key", nargs="+")
    args = parser.parse_args(argv)
    spark = configure(spark or SparkSession.builder.appName("clicktally-lookup").getOrCreate())
    for key, total in counts(spark, args.store, TABLES[args.table], args.key).items():
        print(f"{key}\t{'-' if total is None else total}")


if __name__ == "__main__":
    main()
