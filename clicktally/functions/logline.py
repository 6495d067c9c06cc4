"""Column expressions that take an access-log line apart.

Every function here maps Columns to a Column and uses only built-in Spark
expressions, so the whole parse runs inside whole-stage code generation and
serves batch and streaming DataFrames alike.

A line has five tab-separated fields: client ip, local wall-clock time
``yyyy-MM-dd HH:mm:ss``, the quoted request ``"METHOD /path PROTOCOL"``, the
HTTP status and the referer (``-`` when there is none).  Splitting follows
the rule of the counting job: pieces are cut at every separator and empty
pieces at the end are dropped, so trailing separators add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Log time layout: 'yyyy-MM-dd HH:mm:ss', ASCII digits only, nothing after it.
LOG_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A log time whose month to second may have one digit, with 'T' or a fraction.
LOOSE_LOG_TIME = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:[.][0-9]+)?\z"
)
# A decimal integer as the job accepts it: optional sign, ASCII digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Course pages are the paths starting with this exact, case-sensitive text.
COURSE_PATH_PREFIX = "/class"
# The course number: the start of the path's third '/'-piece, up to its first '.'.
COURSE_NUMBER = r"^/class[^/]*/([+-]?[0-9]+)[.]"
# The second '/'-piece of a referer, when a third non-empty piece follows it.
REFERER_HOST = r"^[^/]*/([^/]*)/+[^/]"


def _rtrim_chars(col: Column, chars: str) -> Column:
    """Drop every trailing character of ``chars`` (no regex involved)."""
    return F.rtrim(col, F.lit(chars))


def split_pieces(col: Column, sep: str) -> Column:
    """Split at every ``sep`` and drop the empty pieces at the end.

    ``sep`` is a single character without regex meaning.  An empty (or
    all-separator) string gives an empty array.
    """
    trimmed = _rtrim_chars(col, sep)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, sep, -1)
    )


def log_fields(value: Column) -> Column:
    """The tab-separated pieces of a raw line, trailing empty pieces dropped."""
    return split_pieces(value, TAB)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based) of a pieces array, null where missing."""
    return F.get(fields, position - 1)


def request_path(request: Column) -> Column:
    """Second space-separated piece of the quoted request, null if absent.

    Quotes stay with their pieces, so ``"GET /a.html HTTP/1.1"`` gives
    ``/a.html``; two spaces in a row give an empty piece.
    """
    pieces = split_pieces(request, " ")
    return F.get(pieces, 1)


def course_id(path: Column) -> Column:
    """Course number of a ``/class`` page, 0 for other pages, null if malformed.

    Cut at every ``/``, a ``/class`` path's third piece must hold a ``.``,
    and the text before its first ``.`` must be a signed decimal that fits in
    32 bits.  One anchored pattern states exactly that: after ``/class`` and
    the rest of its piece, the next piece starts with the number and a ``.``.
    An empty third piece, a missing ``.``, or other text before it fail to
    match, and the cast rejects numbers beyond 32 bits.
    """
    number = F.regexp_extract(path, COURSE_NUMBER, 1)
    return (
        F.when(path.isNull(), F.lit(None).cast("int"))
        .when(~path.startswith(COURSE_PATH_PREFIX), F.lit(0))
        .otherwise(number.try_cast("int"))
    )


def _time_part(raw_time: Column, start: int, length: int) -> Column:
    return F.substring(raw_time, start, length).cast("int")


# Months with 31 days, as the two-digit text of the log time.
LONG_MONTHS = ("01", "03", "05", "07", "08", "10", "12")


def log_time_valid(raw_time: Column) -> Column:
    """True when ``raw_time`` is a real wall-clock time ``yyyy-MM-dd HH:mm:ss``.

    The shape must match exactly (19 characters, ASCII digits), the date must
    exist in the Gregorian calendar (year 1 on, leap years counted), the hour
    be 00-23 and minute and second 00-59.  Once the shape holds, every digit
    group is fixed-width, so the ranges are checked by comparing text; only
    29 February needs the year as a number.
    """
    shaped = F.coalesce(raw_time.rlike(LOG_TIME_SHAPE), F.lit(False))
    year = F.substring(raw_time, 1, 4)
    month = F.substring(raw_time, 6, 2)
    day = F.substring(raw_time, 9, 2)
    y = year.cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    day_ok = (day >= "01") & (
        (day <= "28")
        | ((day == "29") & ((month != "02") | leap))
        | ((day == "30") & (month != "02"))
        | ((day == "31") & month.isin(*LONG_MONTHS))
    )
    real = (
        (year >= "0001")
        & (month >= "01")
        & (month <= "12")
        & day_ok
        & (F.substring(raw_time, 12, 2) <= "23")
        & (F.substring(raw_time, 15, 2) <= "59")
        & (F.substring(raw_time, 18, 2) <= "59")
    )
    return F.when(shaped, real).otherwise(F.lit(False))


def log_time_compact(raw_time: Column) -> Column:
    """The 14-digit ``yyyyMMddHHmmss`` form of a valid log time, else null.

    The wall-clock digits are kept as written; no time zone is applied.
    """
    digits = [F.substring(raw_time, start, length) for start, length in
              ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(log_time_valid(raw_time), F.concat(*digits))


def log_time_millis(raw_time: Column, log_tz: str = "UTC") -> Column:
    """Epoch milliseconds of the instant at which clocks in ``log_tz`` showed
    ``raw_time``; null for a malformed time."""
    instant = F.try_make_timestamp(
        _time_part(raw_time, 1, 4),
        _time_part(raw_time, 6, 2),
        _time_part(raw_time, 9, 2),
        _time_part(raw_time, 12, 2),
        _time_part(raw_time, 15, 2),
        _time_part(raw_time, 18, 2),
        F.lit(log_tz),
    )
    return F.when(log_time_valid(raw_time), F.unix_millis(instant))


def status_code(status_text: Column) -> Column:
    """The HTTP status as an integer: optional sign and ASCII digits that fit
    in 32 bits, no spaces; null otherwise."""
    return F.when(
        F.coalesce(status_text.rlike(SIGNED_DIGITS), F.lit(False)),
        status_text.try_cast("int"),
    )


def referer_host(referer: Column) -> Column:
    """The referring host the way the counting job finds it; '' when none.

    Each ``//`` becomes ``/`` (left to right, no overlap); cut at every ``/``
    with trailing empty pieces dropped, a referer with at least three pieces
    has the second one as its host.  At least three pieces means that after
    the second piece comes a ``/`` and, later, a character other than ``/``,
    which one anchored pattern checks while it captures the host.  Nothing
    is decoded, trimmed or lower-cased, so ports, ``_`` and case stay.  URL
    parsers are not used on purpose: referers carry raw spaces.
    """
    collapsed = F.replace(referer, F.lit("//"), F.lit("/"))
    return F.coalesce(F.regexp_extract(collapsed, REFERER_HOST, 1), F.lit(""))


def day_of(time_compact: Column) -> Column:
    """The ``yyyyMMdd`` day written in a compact log time."""
    return F.substring(time_compact, 1, 8)


def clock_seconds(time: Column) -> Column:
    """Seconds between 1970 and a compact log time, by the log's own clock."""
    part = lambda start, length: F.substring(time, start, length).cast("bigint")
    date = F.make_date(*(part(*p).cast("int") for p in ((1, 4), (5, 2), (7, 2))))
    return F.unix_date(date).cast("bigint") * 86_400 + part(9, 2) * 3_600 + part(11, 2) * 60 + part(13, 2)


def compact_time(clock_seconds: Column) -> Column:
    """The compact log time that :func:`clock_seconds` made the number of."""
    date = F.date_from_unix_date(F.floor(clock_seconds / 86_400).cast("int"))
    second = F.pmod(clock_seconds, F.lit(86_400))
    parts = (F.year(date), F.month(date), F.day(date), F.floor(second / 3_600), F.floor(second / 60) % 60, second % 60)
    digits = F.lit(0).cast("bigint")
    for part in parts:
        digits = digits * 100 + part
    return F.lpad(digits.cast("string"), 14, "0")


def course_row_key(day: Column, course: Column) -> Column:
    """Counter row key ``day_course`` (course in plain decimal)."""
    return F.concat(day, F.lit("_"), course.cast("string"))


def search_row_key(day: Column, host: Column, course: Column) -> Column:
    """Counter row key ``day_host_course``; hosts may contain ``_`` themselves,
    so keys are only ever compared whole."""
    return F.concat(day, F.lit("_"), host, F.lit("_"), course.cast("string"))
