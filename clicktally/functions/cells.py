"""Column expressions for the stored counter tables.

The key-value store keeps one cell per (table, row key, family, qualifier)
and version.  A click counter lives in family ``info``, qualifier
``click_count``, as an 8-byte big-endian signed integer.  Row keys are
``yyyyMMdd_course`` for the course table and ``yyyyMMdd_host_course`` for
the search table; hosts may contain ``_``, so a key is parsed from both ends:
the day is the first eight characters and the course the text after the
last ``_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two counter tables and the cell that holds a click counter.
COURSE_TABLE = "course_clicks_total"
SEARCH_TABLE = "search_clicks_total"
COUNTER_FAMILY = "info"
COUNTER_QUALIFIER = "click_count"

# Row key forms: day '_' course, and day '_' host '_' course.
COURSE_KEY_FORM = r"^([0-9]{8})_(-?[0-9]+)\z"
SEARCH_KEY_FORM = r"(?s)^([0-9]{8})_(.+)_(-?[0-9]+)\z"


def decode_counter(cell_value: Column) -> Column:
    """An 8-byte big-endian signed integer as BIGINT; null for any other length."""
    return F.when(
        F.octet_length(cell_value) == 8,
        F.conv(F.hex(cell_value), 16, -10).cast("bigint"),
    )


def encode_counter(total: Column) -> Column:
    """A BIGINT as the 8-byte big-endian cell value of a counter."""
    return F.unhex(F.lpad(F.hex(total.cast("bigint")), 16, "0"))


def _real_day(day: Column) -> Column:
    return F.try_to_date(day, "yyyyMMdd").isNotNull()


def parse_row_key(table_name: Column, row_key: Column) -> Column:
    """Split a counter row key into a struct of ``day``, ``host``, ``course_id``.

    All three are null when the key does not fit its table's form: an
    eight-digit real date, a non-empty host for the search table, and a
    course of an optional ``-`` and ASCII digits within 32 bits.  ``host`` is
    null for the course table.
    """
    is_course = table_name == COURSE_TABLE
    is_search = table_name == SEARCH_TABLE
    c_day = F.regexp_extract(row_key, COURSE_KEY_FORM, 1)
    c_num = F.regexp_extract(row_key, COURSE_KEY_FORM, 2)
    s_day = F.regexp_extract(row_key, SEARCH_KEY_FORM, 1)
    s_host = F.regexp_extract(row_key, SEARCH_KEY_FORM, 2)
    s_num = F.regexp_extract(row_key, SEARCH_KEY_FORM, 3)

    course_ok = is_course & (c_day != "") & _real_day(c_day) & c_num.try_cast("int").isNotNull()
    search_ok = is_search & (s_day != "") & _real_day(s_day) & s_num.try_cast("int").isNotNull()
    null_str = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    return (
        F.when(
            F.coalesce(course_ok, F.lit(False)),
            F.struct(c_day.alias("day"), null_str.alias("host"), c_num.try_cast("int").alias("course_id")),
        )
        .when(
            F.coalesce(search_ok, F.lit(False)),
            F.struct(s_day.alias("day"), s_host.alias("host"), s_num.try_cast("int").alias("course_id")),
        )
        .otherwise(F.struct(null_str.alias("day"), null_str.alias("host"), null_int.alias("course_id")))
    )
