"""Click counts and the reports built on them.

All counts are one ``groupBy`` on typed key columns, so Spark plans a
partial aggregation in every map task and a single exchange on the key; a
hot course collapses to one partial row per task before the shuffle.  The
day is the one written in the line, so late lines count in their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions import logline as L
from clicktally.operators import parse as P

# Size of the distinct-visitor sketch: DataSketches HLL with 2^12 buckets.
# Small groups stay exact lists of hashed ips; large ones become a dense
# sketch of at most 4 KB with about 1.6% relative standard error.
VISITOR_SKETCH_LG_K = 12


def course_click_days(lines: DataFrame, id_cols=("log_file", "line_no")) -> DataFrame:
    """Course clicks of raw lines with ``day`` and ``host`` attached; the
    ``id_cols`` of each line are carried along."""
    return P.with_day_and_host(P.course_clicks(P.parse_click_log(lines, id_cols)))


def daily_course_clicks(course_click_days_df: DataFrame) -> DataFrame:
    """Clicks per (day, course): the first of the two counter results."""
    return course_click_days_df.groupBy("day", "course_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def daily_search_course_clicks(course_click_days_df: DataFrame) -> DataFrame:
    """Referred clicks per (day, host, course): the second counter result."""
    return (
        course_click_days_df.where(F.col("host") != "")
        .groupBy("day", "host", "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def day_course_keys(course_click_days_df: DataFrame) -> DataFrame:
    """Distinct (day, course) of course clicks with the counter row key."""
    keys = course_click_days_df.select("day", "course_id").distinct()
    return keys.withColumn("row_key", L.course_row_key(F.col("day"), F.col("course_id")))


def day_search_course_keys(course_click_days_df: DataFrame) -> DataFrame:
    """Distinct (day, host, course) of referred clicks with the row key."""
    keys = (
        course_click_days_df.where(F.col("host") != "")
        .select("day", "host", "course_id")
        .distinct()
    )
    return keys.withColumn(
        "row_key", L.search_row_key(F.col("day"), F.col("host"), F.col("course_id"))
    )


def daily_course_status_clicks(course_click_days_df: DataFrame) -> DataFrame:
    """Clicks per (day, course, parsed status): every status is a click."""
    return course_click_days_df.groupBy("day", "course_id", "status_code").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def search_share_per_course_day(course_click_days_df: DataFrame) -> DataFrame:
    """Total and referred clicks per (day, course) and the referred share.

    Summing the referred counts over hosts equals counting the course clicks
    that have a host, so both numbers come from one aggregation and no join.
    """
    counts = course_click_days_df.groupBy("day", "course_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("host") != "").alias("referred_clicks"),
    )
    return counts.withColumn(
        "share", F.col("referred_clicks").cast("double") / F.col("clicks").cast("double")
    )


def approx_distinct_visitors(
    course_click_days_df: DataFrame, lg_k: int = VISITOR_SKETCH_LG_K
) -> DataFrame:
    """Estimated distinct client ips per (day, course) next to the exact clicks.

    Each task builds one HLL sketch per group and the sketches merge after
    the shuffle, so a hot course never gathers its ips in one place.  Unlike
    a register array of fixed size, the sketch holds small groups as exact
    coupon lists, so the many courses with a handful of visitors get exact
    answers and cost a few bytes.  The estimate is clamped to
    [1, click_count], the range the exact answer lies in.  Sketches leave out
    empty strings, so every ip gets a prefix and an empty one counts too.
    """
    counts = course_click_days_df.groupBy("day", "course_id").agg(
        F.hll_sketch_agg(F.concat(F.lit("="), "ip"), lg_k).alias("_sketch"),
        F.count(F.lit(1)).alias("click_count"),
    )
    estimate = F.hll_sketch_estimate(F.col("_sketch"))
    visitors = F.least(F.greatest(estimate, F.lit(1)), F.col("click_count"))
    return counts.select(
        "day", "course_id", visitors.cast("bigint").alias("visitors"), "click_count"
    )


def top_courses_per_day(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked courses of each day, ties to the smaller id.

    ``row_number() <= k`` lets Spark insert a group limit before the
    exchange, so each task ships at most ``k`` rows per day.
    """
    ranking = Window.partitionBy("day").orderBy(F.col("click_count").desc(), F.col("course_id"))
    return (
        daily.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("day", "rank", "course_id", "click_count")
    )


def daily_host_clicks(course_click_days_df: DataFrame) -> DataFrame:
    """Referred course clicks per (day, host), summed over courses.

    Counted straight from the clicks: the same numbers as summing the
    per-course counts, with one shuffle instead of two.
    """
    return (
        course_click_days_df.where(F.col("host") != "")
        .groupBy("day", "host")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_search_hosts_per_day(per_host: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` referring hosts that sent the most course clicks each day.

    ``per_host`` holds ``day, host, click_count`` (``daily_host_clicks``).
    Ties go to the host that sorts first by UTF-8 bytes (Spark's string order).
    """
    ranking = Window.partitionBy("day").orderBy(F.col("click_count").desc(), F.col("host"))
    return (
        per_host.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("day", "rank", "host", "click_count")
    )


PREVIEW_ORDER = ("time", "course_id", "ip", "status_code", "referer", "log_file", "line_no")


def preview_clicks(course_click_rows: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` course clicks in a fixed order, a quick look at a batch.

    ``orderBy().limit()`` plans a per-task top-n merged once, not a full sort.
    """
    return course_click_rows.orderBy(*PREVIEW_ORDER).limit(n)


def rejected_line_summary(classified: DataFrame) -> DataFrame:
    """Rejected lines per (log file, reason) next to the file's line count.

    One aggregation per file counts all lines and each reason at once; the
    counts are then unpivoted and the reasons a file never hit dropped.
    """
    counts = classified.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in P.REASONS],
    )
    stacked = counts.unpivot(
        ids=["log_file", "total_lines"],
        values=list(P.REASONS),
        variableColumnName="reason",
        valueColumnName="rejected_lines",
    )
    return stacked.where(F.col("rejected_lines") > 0).select(
        "log_file", "reason", "rejected_lines", "total_lines"
    )


def rejected_per_channel(intake: DataFrame) -> DataFrame:
    """Rejected lines per (channel, reason) next to the channel's lines read.

    ``intake`` holds ``channel, reason, records`` with a null reason for
    accepted lines (the counting job's intake totals).  The same shape as
    ``rejected_line_summary``: only reasons a channel hit appear.
    """
    counts = intake.groupBy("channel").agg(
        F.sum("records").cast("bigint").alias("records_read"),
        *[
            F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("records"))), F.lit(0))
            .cast("bigint")
            .alias(r)
            for r in P.REASONS
        ],
    )
    stacked = counts.unpivot(
        ids=["channel", "records_read"],
        values=list(P.REASONS),
        variableColumnName="reason",
        valueColumnName="rejected_records",
    )
    return stacked.where(F.col("rejected_records") > 0).select(
        "channel", "reason", "rejected_records", "records_read"
    )


MICROS_PER_HOUR = 3_600 * 1_000_000


def late_landing_per_day(course_click_days_df: DataFrame) -> DataFrame:
    """How late each day's course clicks landed, per day written in the line.

    ``late_clicks`` counts clicks whose file landed at or after the UTC
    midnight ending their day; ``max_lag_hours`` is the longest wait, in whole
    hours, between that midnight and a landing.  It tells how long a day's
    counters keep changing after the day is over.
    """
    day_end = (F.unix_date(F.try_to_date(F.col("day"), "yyyyMMdd")) + 1).cast("bigint") * (
        24 * MICROS_PER_HOUR
    )
    lag = F.unix_micros(F.col("landed_at")) - day_end
    return course_click_days_df.groupBy("day").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.count_if(lag >= 0).alias("late_clicks"),
        F.max(F.when(lag >= 0, F.floor(lag / F.lit(MICROS_PER_HOUR)))).cast("bigint").alias("max_lag_hours"),
    )


def arrival_batch_start(append_time: F.Column, seconds: int = 60) -> F.Column:
    """Start of the ``seconds``-long arrival batch holding ``append_time``:
    windows are aligned to whole multiples of ``seconds`` since the epoch."""
    epoch_seconds = F.floor(F.unix_micros(append_time) / F.lit(1_000_000))
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def batch_record_counts(records: DataFrame, seconds: int = 60) -> DataFrame:
    """Raw records per arrival batch, nulls, repeats and retries included."""
    return records.groupBy(arrival_batch_start(F.col("append_time"), seconds).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("record_count")
    )


def render_access_log(classified: DataFrame) -> DataFrame:
    """Well-formed lines written back in the five-field log format.

    The request is always ``"GET <path> HTTP/1.1"``; the time goes back to
    ``yyyy-MM-dd HH:mm:ss``; the status is plain decimal; an empty referer
    becomes ``-``.  Parsing the result gives the same click again.
    """
    t = F.col("time")
    wall_clock = F.concat(
        F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 2), F.lit("-"),
        F.substring(t, 7, 2), F.lit(" "), F.substring(t, 9, 2), F.lit(":"),
        F.substring(t, 11, 2), F.lit(":"), F.substring(t, 13, 2),
    )
    request = F.concat(F.lit('"GET '), F.col("path"), F.lit(' HTTP/1.1"'))
    referer = F.when(F.col("referer") == "", F.lit("-")).otherwise(F.col("referer"))
    line = F.concat_ws(
        L.TAB, F.col("ip"), wall_clock, request, F.col("status_code").cast("string"), referer
    )
    return P.well_formed(classified).select("log_file", "line_no", line.alias("line"))


def course_traffic_changes(daily: DataFrame, days: int = 7) -> DataFrame:
    """Each course's clicks of a day next to its average over the ``days`` before.

    ``daily`` holds ``day, course_id, click_count`` and is read twice.  A course
    has a row for each day on which, or within ``days`` after which, it was
    clicked, up to the latest day with any click.  Every count is handed to the
    days it matters for, so no course's days are gathered in order.
    """
    date = F.make_date(*(F.substring("day", *p).cast("int") for p in ((1, 4), (5, 2), (7, 2))))
    later = daily.select("course_id", "click_count", date.alias("date"), F.explode(F.sequence(F.lit(0), F.lit(days))).alias("after"))
    day = F.date_format(F.date_add("date", F.col("after")), "yyyyMMdd")
    today = F.col("after") == 0
    usual = F.col("before") / days
    return (
        later.select("course_id", "click_count", "after", day.alias("day"))
        .where(F.col("day") <= daily.agg(F.max("day")).scalar())
        .groupBy("day", "course_id")
        .agg(
            F.sum(F.when(today, F.col("click_count")).otherwise(0)).alias("click_count"),
            F.sum(F.when(today, 0).otherwise(F.col("click_count"))).alias("before"),
        )
        .select("day", "course_id", "click_count", usual.alias("usual_clicks"), (F.col("click_count") - usual).alias("change"))
    )


def log_delivery_gaps(lines: DataFrame) -> DataFrame:
    """Log files with missing lines, or with missing hourly files before them.

    Lines are missing where a number from 1 to the file's greatest ``line_no``
    has no row.  A name like ``edge-1/access.log.2026030114`` gives the server
    and the hour; hours are missing between it and that server's file before.
    Names of another form have no server and no hours.
    """
    files = lines.groupBy("log_file").agg(
        (F.greatest(F.max("line_no"), F.lit(0)) - F.count_distinct(F.when(F.col("line_no") > 0, F.col("line_no")))).alias("missing_lines")
    )
    stamp = F.regexp_extract("log_file", r"(?s)^.*/access[.]log[.]([0-9]{10})\z", 1)
    part = lambda start, length: F.substring("stamp", start, length)
    written = F.concat(part(1, 4), F.lit("-"), part(5, 2), F.lit("-"), part(7, 2), F.lit(" "), part(9, 2), F.lit(":00:00"))
    # Each step comes out of a one-row generator.  Catalyst would otherwise copy
    # it to every place that reads it, and each name be taken apart many times.
    for name, step in (
        ("stamp", stamp), ("written", written), ("time", L.log_time_compact(F.col("written"))),
        ("hour", (L.clock_seconds(F.col("time")) / 3600).cast("bigint")),
    ):
        files = files.select("*", F.explode(F.array(step)).alias(name))
    name_end = len("/access.log.yyyyMMddHH")
    server = F.when(F.col("hour").isNotNull(), F.expr(f"left(log_file, length(log_file) - {name_end})"))
    named = files.select("log_file", server.alias("server"), "missing_lines", "hour")
    # Files without a server don't meet in one group; each has its own.
    of_server = Window.partitionBy("server", F.when(F.col("server").isNull(), F.col("log_file"))).orderBy("hour")
    gap = F.when(F.col("server").isNotNull(), F.coalesce(F.col("hour") - F.lag("hour").over(of_server) - 1, F.lit(0)))
    return named.select("log_file", "server", "missing_lines", gap.alias("missing_hours")).where("missing_lines > 0 OR missing_hours > 0")
