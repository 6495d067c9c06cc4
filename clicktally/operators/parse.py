"""From raw access-log lines to typed clicks and rejected lines.

``classify_lines`` parses every line once and gives each either its typed
click columns or the first reason it fails.  The click table and the
quarantine are two filters of that one classification, so the law "every
line lands in exactly one of them" holds by construction.  Everything is a
narrow, per-row projection: no shuffle, and the same code serves batch
tables and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions import logline as L

# Reasons a line is rejected, in the order they are checked; the first that
# applies is reported.
REASONS = ("too_few_fields", "bad_request", "bad_course_id", "bad_time", "bad_status")

CLICK_COLUMNS = ("ip", "time", "course_id", "status_code", "referer")


def split_log_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``n_fields`` and the five fields ``ip, raw_time, request,
    status_text, referer`` (null where missing) to each line."""
    with_pieces = lines.withColumn("_fields", L.log_fields(F.col(value_col)))
    pieces = F.col("_fields")
    # As in classify_lines: fields come out of a one-row generator, so a
    # filter on them (say "request IS NOT NULL") runs on the split pieces
    # instead of splitting the line again inside the filter.
    fields = F.inline(
        F.array(
            F.struct(
                F.size(pieces).alias("n_fields"),
                L.field(pieces, 1).alias("ip"),
                L.field(pieces, 2).alias("raw_time"),
                L.field(pieces, 3).alias("request"),
                L.field(pieces, 4).alias("status_text"),
                L.field(pieces, 5).alias("referer"),
            )
        )
    )
    return with_pieces.select("*", fields).drop("_fields")


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse each line and name the first check it fails.

    Adds the five fields, ``path``, ``course_id``, ``time`` (14-digit compact
    form), ``status_code`` and ``reason`` (null for a well-formed line).
    Input columns are kept, so callers carry their own ids along.
    """
    return _classify_fields(split_log_fields(lines, value_col))


def _classify_fields(fields: DataFrame) -> DataFrame:
    parsed = fields.withColumn("path", L.request_path(F.col("request"))).withColumns(
        {
            "_course_id": L.course_id(F.col("path")),
            "_time": L.log_time_compact(F.col("raw_time")),
            "_status_code": L.status_code(F.col("status_text")),
        }
    )
    reason = (
        F.when(F.col("n_fields") < 5, F.lit(REASONS[0]))
        .when(F.col("path").isNull(), F.lit(REASONS[1]))
        .when(F.col("_course_id").isNull(), F.lit(REASONS[2]))
        .when(F.col("_time").isNull(), F.lit(REASONS[3]))
        .when(F.col("_status_code").isNull(), F.lit(REASONS[4]))
    )
    # The outcome columns come out of a one-row generator.  Catalyst never
    # pushes a filter on a generator's output below it, so filters such as
    # "reason IS NULL" or "course_id <> 0" are evaluated on the computed
    # columns instead of re-inlining the whole parse into the filter, where
    # each split would run many times per line.
    outcome = F.inline(
        F.array(
            F.struct(
                F.col("_course_id").alias("course_id"),
                F.col("_time").alias("time"),
                F.col("_status_code").alias("status_code"),
                reason.alias("reason"),
            )
        )
    )
    return parsed.select("*", outcome).drop("_course_id", "_time", "_status_code")


def well_formed(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def parse_click_log(
    lines: DataFrame, id_cols=("log_file", "line_no"), on_error: str = "quarantine"
) -> DataFrame:
    """The typed click table: every well-formed line, non-course pages included.

    ``on_error="quarantine"`` (the default) leaves malformed lines out; they
    are what ``quarantine_bad_lines`` returns.  ``on_error="fail"`` stops the
    job at the first malformed line instead, naming its reason.  The check
    sits in the filter condition, so column pruning cannot drop it.
    """
    classified = classify_lines(lines)
    if on_error == "fail":
        message = F.concat(F.lit("malformed log line ("), F.col("reason"), F.lit("): "), F.col("value"))
        stop = F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("boolean"))
        classified = classified.where(F.coalesce(stop, F.lit(True)))
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return well_formed(classified).select(*id_cols, *CLICK_COLUMNS)


def clicks_and_rejects(lines: DataFrame, id_cols=("log_file", "line_no")) -> DataFrame:
    """Both outcomes of one parse: the columns of the click table, and ``value``
    and ``reason``, which are null for well-formed lines."""
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return classify_lines(lines).select(*id_cols, *CLICK_COLUMNS, value, "reason")


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def quarantine_bad_lines(lines: DataFrame, id_cols=("log_file", "line_no")) -> DataFrame:
    """Every line the click table does not accept, with its first failing check."""
    return rejected(classify_lines(lines)).select(*id_cols, "value", "reason")


def mend_bad_lines(lines: DataFrame, id_cols=("log_file", "line_no")) -> DataFrame:
    """Every rejected line with its ``value`` and ``reason``, and with the columns
    of the click table where it parses once harmless faults are mended; otherwise
    ``time`` is null.

    Mended are a missing referer, spaces around the status, and a time with
    one-digit parts, a ``T`` in the middle or a fraction of a second.
    """
    bad = rejected(classify_lines(lines)).select(
        *id_cols, "value", F.col("reason").alias("fault"), "n_fields", "ip", "raw_time", "request", "status_text", "referer"
    )
    padded = F.regexp_replace("raw_time", L.LOOSE_LOG_TIME, "$1-0$2-0$3 0$4:0$5:0$6")
    mended = _classify_fields(
        bad.withColumns(
            {
                "n_fields": F.when(F.col("n_fields") == 4, 5).otherwise(F.col("n_fields")),
                "referer": F.coalesce("referer", F.lit("")),
                "status_text": F.btrim("status_text", F.lit(" ")),
                "raw_time": F.when(
                    F.col("raw_time").rlike(L.LOOSE_LOG_TIME), F.regexp_replace(padded, "(?<=[-: ])0([0-9]{2})", "$1")
                ).otherwise(F.col("raw_time")),
            }
        )
    )
    click = [F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name in CLICK_COLUMNS]
    return mended.select(*id_cols, "value", F.col("fault").alias("reason"), *click)


def course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks on course pages: course id not 0 (negative ids are kept)."""
    return clicks.where(F.col("course_id") != 0)


def with_day_and_host(clicks: DataFrame) -> DataFrame:
    """Add the click's ``day`` (as written in the line) and referring ``host``."""
    return clicks.withColumns(
        {"day": L.day_of(F.col("time")), "host": L.referer_host(F.col("referer"))}
    )


def referred_clicks(course_click_rows: DataFrame, id_cols=("log_file", "line_no")) -> DataFrame:
    """Course clicks that came from a referring host, with that host."""
    return (
        course_click_rows.withColumn("host", L.referer_host(F.col("referer")))
        .where(F.col("host") != "")
        .select(*id_cols, "time", "host", "course_id")
    )


def request_paths(lines: DataFrame) -> DataFrame:
    """The request field and its path, for lines with at least three fields."""
    fields = split_log_fields(lines)
    return fields.where(F.col("n_fields") >= 3).select(
        "log_file", "line_no", "request", L.request_path(F.col("request")).alias("path")
    )


def distinct_paths_with_course(lines: DataFrame) -> DataFrame:
    """Each distinct requested path with the course id it stands for."""
    paths = request_paths(lines).where(F.col("path").isNotNull()).select("path").distinct()
    return paths.select("path", L.course_id(F.col("path")).alias("course_id"))


def distinct_raw_times(lines: DataFrame) -> DataFrame:
    return (
        split_log_fields(lines)
        .where(F.col("raw_time").isNotNull())
        .select("raw_time")
        .distinct()
    )


def log_time_compact_table(lines: DataFrame) -> DataFrame:
    """Each distinct raw log time with its compact form (null if malformed)."""
    return distinct_raw_times(lines).select(
        "raw_time", L.log_time_compact(F.col("raw_time")).alias("compact")
    )


def log_time_millis_table(lines: DataFrame, log_tz: str = "UTC") -> DataFrame:
    """Each distinct raw log time with its epoch milliseconds in ``log_tz``."""
    return distinct_raw_times(lines).select(
        "raw_time", L.log_time_millis(F.col("raw_time"), log_tz).alias("epoch_millis")
    )


def referer_host_table(lines: DataFrame) -> DataFrame:
    """Each distinct referer of a well-formed line with its referring host."""
    referers = parse_click_log(lines).select("referer").distinct()
    return referers.select("referer", L.referer_host(F.col("referer")).alias("host"))
