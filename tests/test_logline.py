"""Edge cases of the per-line column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktally.functions import logline as L


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


# Paths, referers, times, statuses and requests below are made up for the test.
PATHS = [
    ("/class/60417.html", 60417),
    ("/", 0),
    ("/imprint.html", 0),
    ("/Class/1.html", 0),
    ("/class/0.html", 0),
    ("/class/007.html", 7),
    ("/class/-5.html", -5),
    ("/class/+5.html", 5),
    ("/classroom/9.html", 9),
    ("/class/12.html?x=1.2", 12),
    ("/class/12.5.html", 12),
    ("/class/77.html/", 77),
    ("/class/-2147483648.html", -2147483648),
    ("/class/60417", None),
    ("/class", None),
    ("/class/", None),
    ("/class//5.html", None),
    ("/class/abc.html", None),
    ("/class/a/1.html", None),
    ("/class/.html", None),
    ("/class/2147483648.html", None),
    ("/class/ 5.html", None),
    ("/class/5a.html", None),
    ("", 0),
    (None, None),
]


@pytest.mark.parametrize("path,expected", PATHS)
def test_course_id(spark, path, expected):
    assert one_column(spark, [path], L.course_id) == [expected]


REFERERS = [
    ("-", ""),
    ("", ""),
    ("https://owls.example/nests/2?sort=size&view=ä ö", "owls.example"),
    ("https://owls.example", ""),
    ("https://owls.example/", ""),
    ("https://owls.example#nests", ""),
    ("https://owls.example/#nests", "owls.example"),
    ("https://blog.example.org/post", "blog.example.org"),
    ("http://WWW.Example.com:8080/a", "WWW.Example.com:8080"),
    ("www.example.com/a/b", "a"),
    ("//cdn.example.com/a", "cdn.example.com"),
    ("file:///a/b", ""),
    ("http://h///", ""),
    ("http:///a/b", ""),
    ("http://my_host.example/a", "my_host.example"),
    ("http://a.example/s?q=x y", "a.example"),
    ("android-app://org.example.reader", ""),
    ("http://a.example//b", "a.example"),
]


@pytest.mark.parametrize("referer,host", REFERERS)
def test_referer_host(spark, referer, host):
    assert one_column(spark, [referer], L.referer_host) == [host]


TIMES = [
    ("1987-10-11 06:05:04", "19871011060504"),
    ("2026-03-05 07:40:09", "20260305074009"),
    ("2024-02-29 23:59:59", "20240229235959"),
    ("2000-02-29 00:00:00", "20000229000000"),
    ("1900-02-29 00:00:00", None),
    ("2023-02-29 00:00:00", None),
    ("2026-02-30 10:00:00", None),
    ("2026-04-31 10:00:00", None),
    ("2026-13-01 10:00:00", None),
    ("2026-00-01 10:00:00", None),
    ("2026-01-00 10:00:00", None),
    ("2026-3-5 07:40:09", None),
    ("2026-03-05T07:40:09", None),
    ("2026-03-05 07:40:09.250", None),
    ("2026-03-05 07:40:09\n", None),
    ("2026-03-05", None),
    ("2026-03-05 24:00:00", None),
    ("2026-03-05 23:60:00", None),
    ("2026-03-05 23:59:60", None),
    ("yesterday", None),
    ("-", None),
    ("２０２６-03-05 07:40:09", None),
]


@pytest.mark.parametrize("raw,compact", TIMES)
def test_log_time_compact(spark, raw, compact):
    assert one_column(spark, [raw], L.log_time_compact) == [compact]


def test_log_time_millis_zones(spark):
    df = spark.createDataFrame([("2026-03-05 07:40:09",), ("1987-10-11 06:05:04",), ("2026-02-30 00:00:00",)], "x string")
    utc = [r[0] for r in df.select(L.log_time_millis(F.col("x"))).collect()]
    tokyo = [r[0] for r in df.select(L.log_time_millis(F.col("x"), "Asia/Tokyo")).collect()]
    assert utc == [1772696409000, 560930704000, None]
    assert tokyo == [1772696409000 - 32_400_000, 560898304000, None]


STATUSES = [("200", 200), ("+200", 200), ("-1", -1), ("007", 7), (" 200", None), ("200 ", None),
            ("OK", None), ("-", None), ("2OO", None), ("2147483648", None), ("", None)]


@pytest.mark.parametrize("text,code", STATUSES)
def test_status_code(spark, text, code):
    assert one_column(spark, [text], L.status_code) == [code]


REQUESTS = [
    ('"GET /a.html HTTP/1.1"', "/a.html"),
    ('"GET  /a', ""),
    ('"GET', None),
    ('"-"', None),
    ("", None),
    ('"GET /a HTTP/1.1"   ', "/a"),
    ('"POST /Class/1.html HTTP/2.0"', "/Class/1.html"),
]


@pytest.mark.parametrize("request_text,path", REQUESTS)
def test_request_path(spark, request_text, path):
    assert one_column(spark, [request_text], L.request_path) == [path]


def test_row_keys(spark):
    df = spark.createDataFrame([("20260305", "find.example:8443", 4127), ("20260305", "a_b", -5)],
                               "day string, host string, course_id int")
    rows = df.select(
        L.course_row_key(F.col("day"), F.col("course_id")),
        L.search_row_key(F.col("day"), F.col("host"), F.col("course_id")),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("20260305_4127", "20260305_find.example:8443_4127"),
        ("20260305_-5", "20260305_a_b_-5"),
    ]


def test_clock_seconds_turn_back_into_the_compact_time(spark):
    times = ["00010101000000", "15821010120000", "19691231235959", "19700101000000", "20240229235959", "99991231235959", None]
    assert one_column(spark, times, lambda time: L.compact_time(L.clock_seconds(time))) == times
