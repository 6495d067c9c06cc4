"""Column expressions against plain-Python statements of the same rules.

The expressions use anchored patterns and string comparisons for speed; the
rules they implement are stated here directly (split, drop trailing empty
pieces, index) and compared on generated strings.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktally.functions import logline as L

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def pieces(text: str, sep: str) -> list[str]:
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def host_rule(referer: str) -> str:
    parts = pieces(referer.replace("//", "/"), "/")
    return parts[1] if len(parts) >= 3 else ""


def course_rule(path: str):
    if not path.startswith("/class"):
        return 0
    parts = pieces(path, "/")
    if len(parts) < 3 or "." not in parts[2]:
        return None
    number = parts[2][: parts[2].index(".")]
    if not re.fullmatch(r"[+-]?[0-9]+", number):
        return None
    value = int(number)
    return value if -(2**31) <= value < 2**31 else None


def compact_rule(raw: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", raw):
        return None
    try:
        moment = dt.datetime.strptime(raw, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if moment.year < 1:
        return None
    return raw.replace("-", "").replace(" ", "").replace(":", "")


def status_rule(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


# Generated inputs are made up for the test: mixes of the characters that
# matter to each rule.
url_chars = st.text(alphabet="/.:_-?=# aZé0123456789", max_size=24)
referers = st.one_of(
    url_chars,
    st.builds(lambda a, b: a + b, st.sampled_from(["http://", "https://", "//", "file:///", "-", ""]), url_chars),
)
paths = st.one_of(
    url_chars,
    st.builds(lambda a, b: a + b, st.sampled_from(["/class", "/class/", "/classroom/", "/Class/", "/class//"]),
              st.text(alphabet="/.+-0123456789ax?=", max_size=14)),
)
digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
times = st.one_of(
    st.text(alphabet="0123456789-: T.", max_size=21),
    st.builds(lambda y, m, d, h, mi, s: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(0, 2400), st.integers(0, 13), st.integers(0, 32),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
)
statuses = st.one_of(st.text(alphabet="+- 0123456789OK", max_size=12),
                     st.integers(-(2**32), 2**32).map(str))


@SETTINGS
@given(values=st.lists(referers, min_size=1, max_size=60))
def test_referer_host_rule(spark, values):
    assert evaluate(spark, values, L.referer_host) == [host_rule(v) for v in values]


@SETTINGS
@given(values=st.lists(paths, min_size=1, max_size=60))
def test_course_id_rule(spark, values):
    assert evaluate(spark, values, L.course_id) == [course_rule(v) for v in values]


@SETTINGS
@given(values=st.lists(times, min_size=1, max_size=60))
def test_log_time_rule(spark, values):
    assert evaluate(spark, values, L.log_time_compact) == [compact_rule(v) for v in values]


@SETTINGS
@given(values=st.lists(statuses, min_size=1, max_size=60))
def test_status_rule(spark, values):
    assert evaluate(spark, values, L.status_code) == [status_rule(v) for v in values]


@SETTINGS
@given(values=st.lists(st.text(alphabet="ab\t\r ", max_size=12), min_size=1, max_size=60))
def test_field_split_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [list(r[0]) for r in df.select(L.log_fields(F.col("x"))).collect()]
    assert got == [pieces(v, "\t") for v in values]
