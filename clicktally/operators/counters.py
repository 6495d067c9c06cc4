"""The two stored click-counter tables: reads, increments, lookups, overwrites.

The store keeps versioned cells; a counter's current total is its newest
``info:click_count`` version, an 8-byte big-endian integer.  Every operation
here is a keyed aggregation or an equi-join on typed keys, so it runs as a
shuffle on the row key with no per-key round trips.  Join sides are left to
adaptive execution: it broadcasts a side only after measuring it at run
time, and splits a skewed probe partition when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions import cells as C
from clicktally.functions import logline as L

CELL_KEY = ("table_name", "row_key", "family", "qualifier")


def counter_cells(cells: DataFrame, table: str | None = None) -> DataFrame:
    """Cells that hold click counters, optionally of one table only."""
    picked = cells.where(
        (F.col("family") == C.COUNTER_FAMILY) & (F.col("qualifier") == C.COUNTER_QUALIFIER)
    )
    if table is not None:
        picked = picked.where(F.col("table_name") == table)
    return picked


def stored_totals(cells: DataFrame, table: str | None = None) -> DataFrame:
    """Newest counter version per (table, row key) and its decoded total.

    ``is_counter`` is false when that newest value is not 8 bytes; then
    ``click_count`` is null.  Values are decoded before the aggregation so
    its buffers are fixed-width numbers and Spark can hash-aggregate.  For
    one table the grouping key is ``row_key`` alone, so a later join on
    ``row_key`` reuses this shuffle instead of adding one.
    """
    picked = counter_cells(cells, table).select(
        "table_name",
        "row_key",
        "version",
        C.decode_counter(F.col("cell_value")).alias("_total"),
        (F.octet_length("cell_value") == 8).alias("_is_counter"),
    )
    keys = ["row_key"] if table is not None else ["table_name", "row_key"]
    newest = picked.groupBy(*keys).agg(
        F.max("version").alias("version"),
        F.max_by("_total", "version").alias("click_count"),
        F.max_by("_is_counter", "version").alias("is_counter"),
    )
    if table is not None:
        newest = newest.withColumn("table_name", F.lit(table))
    return newest.select("table_name", "row_key", "version", "click_count", "is_counter")


def decode_counter_cells(cells: DataFrame) -> DataFrame:
    """Stored counters as typed rows: key parts, total and newest version."""
    totals = stored_totals(cells)
    parts = C.parse_row_key(F.col("table_name"), F.col("row_key"))
    return totals.withColumn("_parts", parts).select(
        "table_name",
        "row_key",
        F.col("_parts.day").alias("day"),
        F.col("_parts.host").alias("host"),
        F.col("_parts.course_id").alias("course_id"),
        "click_count",
        "version",
    )


def not_counter_keys(stored: DataFrame) -> DataFrame:
    """Report of keys whose newest stored value is not an 8-byte counter."""
    return stored.where(~F.col("is_counter")).select(
        "table_name", "row_key", "version", F.lit("newest value is not 8 bytes").alias("problem")
    )


def course_deltas(course_click_days_df: DataFrame) -> DataFrame:
    """Course clicks per row key ``day_course``: ``table_name, row_key, click_count``."""
    key = L.course_row_key(F.col("day"), F.col("course_id"))
    return course_click_days_df.groupBy(F.lit(C.COURSE_TABLE).alias("table_name"), key.alias("row_key")).agg(
        F.count(F.lit(1)).alias("click_count")
    )


def search_deltas(course_click_days_df: DataFrame) -> DataFrame:
    """Referred clicks per row key ``day_host_course``: ``table_name, row_key, click_count``."""
    key = L.search_row_key(F.col("day"), F.col("host"), F.col("course_id"))
    return (
        course_click_days_df.where(F.col("host") != "")
        .groupBy(F.lit(C.SEARCH_TABLE).alias("table_name"), key.alias("row_key"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def lookup_counts(probes: DataFrame, cells: DataFrame, table: str) -> DataFrame:
    """Answer each probe of ``table`` with the key's stored total.

    0 when the key was never stored (or is null); null when its newest value
    is not an 8-byte counter.  Keys match whole and byte for byte.

    Only the cells of probed keys are aggregated.  The totals are grouped by
    table and key, so the join with the probes shuffles both sides by itself
    and adaptive execution can split a key that is probed very often.
    """
    asked = probes.where(F.col("table_name") == table).select("probe_id", "row_key")
    wanted = asked.where(F.col("row_key").isNotNull()).select("row_key").distinct()
    relevant = counter_cells(cells, table).join(wanted, "row_key", "left_semi")
    stored = stored_totals(relevant).select("row_key", "click_count", F.lit(True).alias("_found"))
    total = F.when(F.col("_found"), F.col("click_count")).otherwise(F.lit(0).cast("bigint"))
    return asked.join(stored, "row_key", "left").select("probe_id", "row_key", total.alias("click_count"))


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply cell overwrites: per cell the highest version wins, a put beats a
    stored version of the same version, and a later put beats an earlier one.

    Nothing is added up: a put replaces the value, counters included.
    """
    stored = cells.select(
        *CELL_KEY,
        "version",
        F.lit(False).alias("from_put"),
        F.lit(None).cast("bigint").alias("put_id"),
        "cell_value",
    )
    written = puts.select(
        *CELL_KEY,
        "version",
        F.lit(True).alias("from_put"),
        "put_id",
        F.col("cell_value").cast("binary").alias("cell_value"),
    )
    winner = stored.unionByName(written).groupBy(*CELL_KEY).agg(
        F.max(F.struct("version", "from_put", "put_id", "cell_value")).alias("_w")
    )
    return winner.select(
        *CELL_KEY,
        F.col("_w.cell_value").alias("cell_value"),
        F.col("_w.version").alias("version"),
        F.col("_w.from_put").alias("from_put"),
    )


def newest_cells(cells: DataFrame) -> DataFrame:
    """Only the newest version of each cell."""
    return cells.groupBy(*CELL_KEY).agg(
        F.max("version").alias("version"), F.max_by("cell_value", "version").alias("cell_value")
    )


def recounted_totals(course_click_days_df: DataFrame) -> DataFrame:
    """Totals of both tables counted anew from clicks: ``table_name, row_key,
    day, click_count``.  The clicks are counted once, per day, host and course;
    both tables follow from those counts."""
    course_key = L.course_row_key(F.col("day"), F.col("course_id"))
    search_key = L.search_row_key(F.col("day"), F.col("host"), F.col("course_id"))
    counted = course_click_days_df.groupBy("day", "host", "course_id").agg(F.count(F.lit(1)).alias("clicks"))
    keys = F.array(
        F.struct(F.lit(C.COURSE_TABLE).alias("table_name"), course_key.alias("row_key")),
        F.struct(F.lit(C.SEARCH_TABLE).alias("table_name"), F.when(F.col("host") != "", search_key).alias("row_key")),
    )
    return (
        counted.select("day", "clicks", F.inline(keys))
        .where(F.col("row_key").isNotNull())
        .groupBy("table_name", "row_key", "day")
        .agg(F.sum("clicks").alias("click_count"))
    )


def clicks_added(cells: DataFrame, clicks: DataFrame, version: int) -> DataFrame:
    """``cells``, one version of each, with the ``clicks`` (``table_name,
    row_key, click_count``, one row per key) added to their counters.

    A counter that gets clicks gets a new version: ``version`` or, if the
    stored one is not older, one above it.  All other cells stay as they are,
    as do counters whose value is not 8 bytes, clicked or not.
    """
    more = clicks.select(
        "table_name", "row_key", F.lit(C.COUNTER_FAMILY).alias("family"), F.lit(C.COUNTER_QUALIFIER).alias("qualifier"),
        F.col("click_count").alias("_more"),
    )
    adds = F.col("_more").isNotNull() & (F.coalesce(F.octet_length("cell_value"), F.lit(8)) == 8)
    total = F.coalesce(C.decode_counter(F.col("cell_value")), F.lit(0)) + F.col("_more")
    newer = F.greatest(F.lit(version).cast("bigint"), F.col("version") + 1)
    return cells.join(more, list(CELL_KEY), "full_outer").select(
        *CELL_KEY,
        F.when(adds, newer).otherwise(F.col("version")).alias("version"),
        F.when(adds, C.encode_counter(total)).otherwise(F.col("cell_value")).alias("cell_value"),
    )


def recounted_cells(cells: DataFrame, recounted: DataFrame, version: int) -> DataFrame:
    """``cells`` with their counters replaced by the ``recounted`` totals.

    A stored counter that has no recounted total disappears.  Cells that are no
    counters stay, and so do counters whose row key names no real day.
    """
    counters = recounted.select(
        "table_name", "row_key", F.lit(C.COUNTER_FAMILY).alias("family"), F.lit(C.COUNTER_QUALIFIER).alias("qualifier"),
        F.lit(version).cast("bigint").alias("version"), C.encode_counter(F.col("click_count")).alias("cell_value"),
    )
    is_counter = (F.col("family") == C.COUNTER_FAMILY) & (F.col("qualifier") == C.COUNTER_QUALIFIER)
    day = C.parse_row_key(F.col("table_name"), F.col("row_key")).getField("day")
    return counters.unionByName(cells.where(~is_counter | day.isNull()).select(counters.columns))


def compared_totals(cells: DataFrame, course_click_days_df: DataFrame) -> DataFrame:
    """Stored totals next to the totals recomputed from logs, for each key of
    either side that names a day: ``table_name, row_key, day, stored_count,
    recomputed_count, is_counter``, null where a side lacks the key."""
    parts = C.parse_row_key(F.col("table_name"), F.col("row_key"))
    stored = (
        stored_totals(cells)
        .withColumn("stored_day", parts.getField("day"))
        .where(F.col("stored_day").isNotNull())
        .select("table_name", "row_key", "stored_day", F.coalesce("click_count", F.lit(0)).alias("stored_count"), "is_counter")
    )
    recomputed = recounted_totals(course_click_days_df).withColumnRenamed("click_count", "recomputed_count")
    joined = stored.join(recomputed, ["table_name", "row_key"], "full_outer")
    return joined.withColumn("day", F.coalesce("day", "stored_day")).drop("stored_day")


def counter_drift(compared: DataFrame) -> DataFrame:
    """Keys of :func:`compared_totals` whose two totals differ.

    Only days that both the stored counters and the logs cover are compared
    (per table), so days outside either source do not show up as drift.  A
    missing key counts as 0 on its side.  Keys whose newest stored value is
    not an 8-byte counter are left out (``not_counter_keys`` reports them).
    """
    covered = (
        compared.groupBy("table_name", "day")
        .agg(F.count("stored_count").alias("stored"), F.count("recomputed_count").alias("recomputed"))
        .where("stored > 0 AND recomputed > 0")
    )
    stored_count = F.coalesce(F.col("stored_count"), F.lit(0)).cast("bigint")
    recomputed_count = F.coalesce(F.col("recomputed_count"), F.lit(0)).cast("bigint")
    return compared.join(covered, ["table_name", "day"], "left_semi").where(F.coalesce(F.col("is_counter"), F.lit(True))).select(
        "table_name",
        "row_key",
        stored_count.alias("stored_count"),
        recomputed_count.alias("recomputed_count"),
        (recomputed_count - stored_count).alias("difference"),
    ).where(F.col("difference") != 0)
