"""Named jobs over the stored counter tables.

The backfill computes both counter tables from every landed log line; the
increment jobs add new clicks onto stored totals; lookups answer bulk key
requests; ``put_cells`` applies bulk overwrites.  Jobs that produce tables
write them below a fresh folder in the session's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.functions import cells as C
from clicktally.functions import logline as L
from clicktally.operators import counters as K
from clicktally.operators import metrics as M
from clicktally.operators import parse as P
from clicktally.plans.clicks import PARSED_LINES_SQL
from clicktally.session import new_work_dir
from clicktally.sources import counter_store as CS
from clicktally.sources.tables import read_table

COURSE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("course_id", T.IntegerType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("day", T.StringType()),
    ]
)
SEARCH_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("course_id", T.IntegerType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("day", T.StringType()),
    ]
)


def _write_by_day(frame: DataFrame, path: str) -> None:
    """Write a day-partitioned table; a rerun replaces the whole table.

    Rows are rebalanced on ``day`` first, so each day lands in few files
    while a day too large for one task is still split across several.
    """
    (
        frame.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(path)
    )


def run_backfill(lines: DataFrame, warehouse: str) -> None:
    """Batch job: both counter tables from all landed lines.

    Writes ``quarantine`` (rejected lines and reasons), and
    ``course_clicks_total`` and ``search_clicks_total`` partitioned by day,
    below ``warehouse``.  Each line is parsed once, in one aggregation whose
    groups are the (day, host, course) click counts and, apart from them, the
    rejected lines (identical copies of a line form one group with their
    count).  Only this aggregate is persisted: its size follows the distinct
    keys and the rejected lines, not the number of clicks, and map-side
    combining keeps a hot key from reaching one task as raw rows.  The
    quarantine and both counter tables are written from it; cached blocks
    lost with an executor are recomputed from the scan.  A rerun replaces all
    three tables, days that are gone from the input included.
    """
    classified = P.classify_lines(lines)
    bad = F.col("reason").isNotNull()
    good = ~bad
    grouped = (
        classified.where(bad | (F.col("course_id") != 0))
        .groupBy(
            F.when(bad, F.col("log_file")).alias("log_file"),
            F.when(bad, F.col("line_no")).alias("line_no"),
            F.when(bad, F.col("value")).alias("value"),
            "reason",
            F.when(good, L.day_of(F.col("time"))).alias("day"),
            F.when(good, L.referer_host(F.col("referer"))).alias("host"),
            F.when(good, F.col("course_id")).alias("course_id"),
        )
        .agg(F.count(F.lit(1)).alias("click_count"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        copies = F.explode(F.array_repeat(F.lit(True), F.col("click_count").cast("int")))
        (
            grouped.where(bad)
            .select("log_file", "line_no", "value", "reason", copies.alias("_copy"))
            .drop("_copy")
            .write.mode("overwrite")
            .parquet(f"{warehouse}/quarantine")
        )
        fine = grouped.where(good)
        course = fine.groupBy("day", "course_id").agg(F.sum("click_count").alias("click_count"))
        _write_by_day(
            course.select(
                L.course_row_key(F.col("day"), F.col("course_id")).alias("row_key"),
                "course_id",
                "click_count",
                "day",
            ),
            f"{warehouse}/{C.COURSE_TABLE}",
        )
        search = fine.where(F.col("host") != "")
        _write_by_day(
            search.select(
                L.search_row_key(F.col("day"), F.col("host"), F.col("course_id")).alias("row_key"),
                "host",
                "course_id",
                "click_count",
                "day",
            ),
            f"{warehouse}/{C.SEARCH_TABLE}",
        )
    finally:
        grouped.unpersist()


def read_counter_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Both written counter tables as ``table_name, row_key, click_count``."""
    course = spark.read.schema(COURSE_TABLE_SCHEMA).parquet(f"{warehouse}/{C.COURSE_TABLE}")
    search = spark.read.schema(SEARCH_TABLE_SCHEMA).parquet(f"{warehouse}/{C.SEARCH_TABLE}")
    return course.select(
        F.lit(C.COURSE_TABLE).alias("table_name"), "row_key", "click_count"
    ).unionByName(
        search.select(F.lit(C.SEARCH_TABLE).alias("table_name"), "row_key", "click_count")
    )


def backfill_click_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill both counter tables from the whole access log; return them."""
    warehouse = new_work_dir(spark, "backfill_click_counters")
    run_backfill(read_table(spark, folder, "access_log"), warehouse)
    return read_counter_tables(spark, warehouse)


def run_increment(
    spark: SparkSession,
    store: str,
    clicks: DataFrame,
    version: int | None = None,
    batch: tuple[str, int] | None = None,
) -> None:
    """Add ``clicks`` (``table_name, row_key, click_count``) onto the counter
    tables in ``store``; lookups see the new totals from then on.

    Only the days with new clicks are read and written.  Adding the same clicks
    again counts them again, unless ``batch`` names them (see ``counter_store.update``).
    """
    clicks = clicks.persist()
    try:
        days = {r.day for r in clicks.select(F.substring("row_key", 1, 8).alias("day")).distinct().collect()}
        now = version or int(time.time() * 1000)
        CS.update(spark, store, lambda cells: K.clicks_added(cells, clicks, now), days.__contains__, batch)
    finally:
        clicks.unpersist()


def _store(spark: SparkSession, folder: str, name: str) -> str:
    """A new store with the exported counters, and next to it the report of
    keys whose value is not an 8-byte counter."""
    work_dir = new_work_dir(spark, name)
    CS.fill(spark, f"{work_dir}/store", read_table(spark, folder, "counter_cells"))
    stored = K.stored_totals(CS.read_cells(spark, f"{work_dir}/store"))
    K.not_counter_keys(stored).write.parquet(f"{work_dir}/not_counter_keys")
    return f"{work_dir}/store"


def _totals(spark: SparkSession, store: str) -> DataFrame:
    totals = K.stored_totals(CS.read_cells(spark, store)).where("is_counter")
    return totals.select("table_name", "row_key", "click_count")


def increment_course_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored course totals plus the day-course clicks of the access log."""
    store = _store(spark, folder, "increment_course_counts")
    run_increment(spark, store, K.course_deltas(M.course_click_days(read_table(spark, folder, "access_log"))))
    return _totals(spark, store).where(F.col("table_name") == C.COURSE_TABLE).drop("table_name")


def increment_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored search totals plus the day-host-course referred clicks."""
    store = _store(spark, folder, "increment_search_counts")
    run_increment(spark, store, K.search_deltas(M.course_click_days(read_table(spark, folder, "access_log"))))
    return _totals(spark, store).where(F.col("table_name") == C.SEARCH_TABLE).drop("table_name")


def lookup_course_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the course-table probes with stored totals (0 if never stored)."""
    return K.lookup_counts(
        read_table(spark, folder, "count_probes"),
        read_table(spark, folder, "counter_cells"),
        C.COURSE_TABLE,
    )


def lookup_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the search-table probes with stored totals (0 if never stored)."""
    return K.lookup_counts(
        read_table(spark, folder, "count_probes"),
        read_table(spark, folder, "counter_cells"),
        C.SEARCH_TABLE,
    )


def run_put_cells(cells: DataFrame, puts: DataFrame, out_path: str) -> None:
    """Apply ``puts`` to ``cells`` and write the updated cell table."""
    K.put_cells(cells, puts).write.mode("overwrite").parquet(out_path)


PUT_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("cell_value", T.BinaryType()),
        T.StructField("version", T.LongType()),
        T.StructField("from_put", T.BooleanType()),
    ]
)


def put_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the batch of cell overwrites and return the written cell table."""
    out_path = new_work_dir(spark, "put_cells") + "/cells"
    run_put_cells(
        read_table(spark, folder, "counter_cells"), read_table(spark, folder, "cell_puts"), out_path
    )
    return spark.read.schema(PUT_RESULT_SCHEMA).parquet(out_path)


def counter_value_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of both counter tables whose newest stored value is not an
    8-byte counter: increments leave them out, lookups answer null."""
    return K.not_counter_keys(K.stored_totals(read_table(spark, folder, "counter_cells")))


def counter_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose stored total differs from the total recomputed from the
    access log, on the days both cover."""
    clicks = M.course_click_days(read_table(spark, folder, "access_log"))
    compared = K.compared_totals(read_table(spark, folder, "counter_cells"), clicks)
    # Read twice below, so the log is not parsed twice.
    path = new_work_dir(spark, "counter_drift")
    compared.write.parquet(path)
    return K.counter_drift(spark.read.schema(compared.schema).parquet(path))


def run_repair(
    spark: SparkSession, store: str, lines: DataFrame, from_day: str = "20260301", version: int | None = None
) -> None:
    """Recount the days from ``from_day`` on in the counter tables of ``store``
    and keep the older totals, whose files are neither read nor written.

    Lookups see the repaired totals from then on, or the old ones if it fails.
    """
    recounted = K.recounted_totals(M.course_click_days(lines)).where(F.col("day") >= from_day)
    now = version or int(time.time() * 1000)
    CS.update(spark, store, lambda cells: K.recounted_cells(cells, recounted, now), lambda day: day >= from_day)


def repair_counter_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Both counter tables after a repair from the access log, as lookups see
    them; keys whose value is not a counter are left out and reported."""
    store = _store(spark, folder, "repair_counter_tables")
    run_repair(spark, store, read_table(spark, folder, "access_log"))
    return _totals(spark, store)


def run_recovery(
    spark: SparkSession, store: str, lines: DataFrame, out_dir: str, delivery: str = "recovered-lines", number: int = 0
) -> DataFrame:
    """Recover the rejected ``lines`` whose fault is harmless and add their course
    clicks to both counter tables of ``store``.  Returns the recovered lines.

    ``<out_dir>/recovered=true`` gets the recovered lines and ``recovered=false``
    the new quarantine.  ``delivery`` and ``number`` name these lines: the store
    notes them together with the new totals, so a rerun adds nothing twice.
    """
    mended = P.mend_bad_lines(lines).withColumn("recovered", F.col("time").isNotNull())
    mended.write.partitionBy("recovered").parquet(out_dir)
    clicks = spark.read.schema(mended.schema).parquet(out_dir).where("recovered")
    days = P.with_day_and_host(P.course_clicks(clicks))
    run_increment(spark, store, K.course_deltas(days).unionByName(K.search_deltas(days)), batch=(delivery, number))
    return clicks


def recover_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines that parse once harmless faults are mended; their clicks
    are added to the counter tables."""
    store, out_dir = _store(spark, folder, "recover_quarantined_lines"), new_work_dir(spark, "recovered_lines")
    recovered = run_recovery(spark, store, read_table(spark, folder, "access_log"), out_dir)
    return recovered.select("log_file", "line_no", "reason", *P.CLICK_COLUMNS)


def decode_counter_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The stored counters as typed totals per day, host and course."""
    return K.decode_counter_cells(read_table(spark, folder, "counter_cells"))


# Result SQL (DuckDB) -------------------------------------------------------

# Newest click counter per key and its value as a signed 64-bit integer.
STORED_TOTALS_SQL = r"""
stored AS (
  SELECT table_name, row_key, max(version) AS version, arg_max(cell_value, version) AS v
  FROM counter_cells WHERE family = 'info' AND qualifier = 'click_count'
  GROUP BY table_name, row_key
),
stored_totals AS (
  SELECT table_name, row_key, version, octet_length(v) = 8 AS is_counter,
         CASE WHEN octet_length(v) = 8 THEN
           CAST(CASE WHEN ('0x' || hex(v))::UBIGINT >= 9223372036854775808
                     THEN ('0x' || hex(v))::UBIGINT::HUGEINT - 18446744073709551616
                     ELSE ('0x' || hex(v))::UBIGINT::HUGEINT END AS BIGINT)
         END AS click_count
  FROM stored
)
"""


def _lookup_sql(table: str) -> str:
    return f"""
WITH {STORED_TOTALS_SQL.strip()}
SELECT p.probe_id, p.row_key,
       CASE WHEN s.row_key IS NULL THEN 0 ELSE s.click_count END AS click_count
FROM count_probes p
LEFT JOIN stored_totals s ON s.table_name = '{table}' AND s.row_key = p.row_key
WHERE p.table_name = '{table}'
"""


LOOKUP_COURSE_COUNTS_SQL = _lookup_sql(C.COURSE_TABLE)
LOOKUP_SEARCH_COUNTS_SQL = _lookup_sql(C.SEARCH_TABLE)

DECODE_COUNTER_CELLS_SQL = f"""
WITH {STORED_TOTALS_SQL.strip()},
parts AS (
  SELECT *,
    regexp_extract(row_key, '^([0-9]{{8}})_(-?[0-9]+)$', 1) AS c_day,
    regexp_extract(row_key, '^([0-9]{{8}})_(-?[0-9]+)$', 2) AS c_num,
    regexp_extract(row_key, '(?s)^([0-9]{{8}})_(.+)_(-?[0-9]+)$', 1) AS s_day,
    regexp_extract(row_key, '(?s)^([0-9]{{8}})_(.+)_(-?[0-9]+)$', 2) AS s_host,
    regexp_extract(row_key, '(?s)^([0-9]{{8}})_(.+)_(-?[0-9]+)$', 3) AS s_num
  FROM stored_totals
),
checked AS (
  SELECT *,
    table_name = '{C.COURSE_TABLE}' AND c_day <> '' AND TRY_STRPTIME(c_day, '%Y%m%d') IS NOT NULL
      AND TRY_CAST(c_num AS INTEGER) IS NOT NULL AS course_ok,
    table_name = '{C.SEARCH_TABLE}' AND s_day <> '' AND TRY_STRPTIME(s_day, '%Y%m%d') IS NOT NULL
      AND TRY_CAST(s_num AS INTEGER) IS NOT NULL AS search_ok
  FROM parts
)
SELECT table_name, row_key,
  CASE WHEN course_ok THEN c_day WHEN search_ok THEN s_day END AS day,
  CASE WHEN search_ok THEN s_host END AS host,
  CASE WHEN course_ok THEN TRY_CAST(c_num AS INTEGER) WHEN search_ok THEN TRY_CAST(s_num AS INTEGER) END
    AS course_id,
  click_count, version
FROM checked
"""

COUNTER_VALUE_PROBLEMS_SQL = f"""
WITH {STORED_TOTALS_SQL.strip()}
SELECT table_name, row_key, version, 'newest value is not 8 bytes' AS problem
FROM stored_totals WHERE NOT is_counter
"""

PUT_CELLS_SQL = """
WITH candidates AS (
  SELECT table_name, row_key, family, qualifier, cell_value, version, false AS from_put,
         NULL::BIGINT AS put_id FROM counter_cells
  UNION ALL
  SELECT table_name, row_key, family, qualifier, encode(cell_value), version, true, put_id
  FROM cell_puts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY version DESC, from_put DESC, put_id DESC NULLS LAST) AS rn
  FROM candidates
)
SELECT table_name, row_key, family, qualifier, cell_value, version, from_put FROM ranked WHERE rn = 1
"""


def _increment_sql(table: str, deltas: str) -> str:
    return (
        "WITH "
        + PARSED_LINES_SQL.strip()
        + ",\n"
        + STORED_TOTALS_SQL.strip()
        + f""",
deltas AS ({deltas}),
base AS (SELECT row_key, click_count, is_counter FROM stored_totals WHERE table_name = '{table}')
SELECT coalesce(b.row_key, d.row_key) AS row_key,
       CAST(coalesce(b.click_count, 0) + coalesce(d.n, 0) AS BIGINT) AS click_count
FROM base b FULL OUTER JOIN deltas d ON b.row_key = d.row_key
WHERE coalesce(b.is_counter, true)
"""
    )


INCREMENT_COURSE_COUNTS_SQL = _increment_sql(
    C.COURSE_TABLE,
    "SELECT day || '_' || CAST(course_id AS VARCHAR) AS row_key, count(*) AS n "
    "FROM course_clicks GROUP BY ALL",
)
INCREMENT_SEARCH_COUNTS_SQL = _increment_sql(
    C.SEARCH_TABLE,
    "SELECT day || '_' || host || '_' || CAST(course_id AS VARCHAR) AS row_key, count(*) AS n "
    "FROM course_clicks WHERE host <> '' GROUP BY ALL",
)

# Both counter tables computed from all landed lines.
COUNTER_TABLES_SQL = """
SELECT 'course_clicks_total' AS table_name, day || '_' || CAST(course_id AS VARCHAR) AS row_key,
       count(*) AS click_count
FROM course_clicks GROUP BY ALL
UNION ALL
SELECT 'search_clicks_total', day || '_' || host || '_' || CAST(course_id AS VARCHAR), count(*)
FROM course_clicks WHERE host <> '' GROUP BY ALL
"""
BACKFILL_CLICK_COUNTERS_SQL = "WITH " + PARSED_LINES_SQL.strip() + "\n" + COUNTER_TABLES_SQL.strip()

COUNTER_DRIFT_SQL = (
    "WITH "
    + PARSED_LINES_SQL.strip()
    + ",\n"
    + DECODE_COUNTER_CELLS_SQL.strip()[len("WITH "):].split("\nSELECT table_name, row_key,\n")[0]
    + """,
stored_keys AS (
  SELECT table_name, row_key, CASE WHEN course_ok THEN c_day WHEN search_ok THEN s_day END AS day,
         click_count AS stored_count, is_counter
  FROM checked WHERE course_ok OR search_ok
),
recomputed AS (
  SELECT 'course_clicks_total' AS table_name, day || '_' || CAST(course_id AS VARCHAR) AS row_key, day,
         count(*) AS recomputed_count
  FROM course_clicks GROUP BY ALL
  UNION ALL
  SELECT 'search_clicks_total', day || '_' || host || '_' || CAST(course_id AS VARCHAR), day, count(*)
  FROM course_clicks WHERE host <> '' GROUP BY ALL
),
both_days AS (
  SELECT DISTINCT table_name, day FROM stored_keys
  INTERSECT
  SELECT DISTINCT table_name, day FROM recomputed
),
s AS (SELECT * FROM stored_keys WHERE (table_name, day) IN (SELECT (table_name, day) FROM both_days)),
r AS (SELECT * FROM recomputed WHERE (table_name, day) IN (SELECT (table_name, day) FROM both_days)),
compared AS (
  SELECT coalesce(s.table_name, r.table_name) AS table_name, coalesce(s.row_key, r.row_key) AS row_key,
         CAST(coalesce(s.stored_count, 0) AS BIGINT) AS stored_count,
         CAST(coalesce(r.recomputed_count, 0) AS BIGINT) AS recomputed_count, s.is_counter
  FROM s FULL OUTER JOIN r ON s.table_name = r.table_name AND s.row_key = r.row_key
)
SELECT table_name, row_key, stored_count, recomputed_count, recomputed_count - stored_count AS difference
FROM compared WHERE coalesce(is_counter, true) AND recomputed_count <> stored_count
"""
)

REPAIR_COUNTER_TABLES_SQL = (
    "WITH "
    + PARSED_LINES_SQL.strip()
    + ",\ndecoded AS ("
    + DECODE_COUNTER_CELLS_SQL.strip()
    + "),\nrecounted AS ("
    + COUNTER_TABLES_SQL.strip()
    + """)
SELECT table_name, row_key, click_count FROM recounted WHERE substr(row_key, 1, 8) >= '20260301'
UNION ALL
SELECT table_name, row_key, click_count FROM decoded
WHERE (day IS NULL OR day < '20260301') AND click_count IS NOT NULL
"""
)

# The rejected lines are written anew without their harmless faults and parsed a
# second time, with the first reason in place of landed_at and chr(1) for an
# empty referer, which would otherwise be cut off as a trailing field.
RECOVER_QUARANTINED_LINES_SQL = f"""
WITH {PARSED_LINES_SQL.strip()},
loose AS (
  SELECT *, regexp_extract(raw_time,
    '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})[ T]([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}})([.][0-9]+)?$',
    ['y', 'mo', 'd', 'h', 'mi', 's']) AS t
  FROM classified WHERE reason IS NOT NULL AND n_fields >= 4
),
mended AS (
  SELECT log_file, line_no, reason AS landed_at,
         ip || chr(9) || CASE WHEN t.y <> '' THEN t.y || '-' || lpad(t.mo, 2, '0') || '-' || lpad(t.d, 2, '0') || ' '
           || lpad(t.h, 2, '0') || ':' || lpad(t.mi, 2, '0') || ':' || lpad(t.s, 2, '0') ELSE raw_time END
         || chr(9) || request || chr(9) || trim(status_text, ' ') || chr(9)
         || CASE WHEN coalesce(referer, '') = '' THEN chr(1) ELSE referer END AS value
  FROM loose
)
SELECT log_file, line_no, landed_at AS reason, ip, "time", course_id, status_code,
       CASE WHEN referer = chr(1) THEN '' ELSE referer END AS referer
FROM (WITH {PARSED_LINES_SQL.strip().replace("FROM access_log", "FROM mended")}
      SELECT * FROM classified WHERE reason IS NULL)
"""
