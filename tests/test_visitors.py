"""Visitor reports and the counter repair on small cases with known results.

All log lines, addresses and counters here are made up for the test.
"""

from __future__ import annotations

import re
from clicktally.operators import metrics as M
from clicktally.operators import parse as P
from clicktally.operators import visitors as V


def log(spark, *requests):
    """Log lines of (ip, time, path, referer)."""
    rows = [("f", i, f'{ip}\t{time}\t"GET {path} HTTP/1.1"\t200\t{referer}') for i, (ip, time, path, referer) in enumerate(requests)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, value string")


def test_visits(spark):
    lines = log(
        spark,
        ("a", "2024-02-29 23:50:00", "/", "-"),
        ("a", "2024-02-29 23:50:00", "/class/5.html", "https://z.example/x"),
        ("a", "2024-02-29 23:50:00", "/class/5.html", "https://b.example/x"),
        ("a", "2024-03-01 00:20:00", "/class/6.html", "https://a.example/x"),
        ("a", "2024-03-01 00:50:01", "/", "-"),
        ("", "2024-03-01 00:50:01", "/class/-7.html", "-"),
    )
    got = sorted(tuple(r) for r in V.visits_by_source(P.parse_click_log(lines)).collect())
    assert got == [
        ("", "20240301005001", "20240301005001", "", 1, 1, 1),
        ("a", "20240229235000", "20240301002000", "b.example", 4, 3, 2),
        ("a", "20240301005001", "20240301005001", "", 1, 0, 0),
    ]


def test_visits_of_odd_and_repeated_rows(spark):
    rows = [
        (None, "19691231235959", 0, None), (None, "19700101002959", 7, "https://b.example/x"),
        ("a", "00010101000000", 0, "-"), ("a", "99991231235959", 5, "https://b.example/x"),
        ("b", "20240229120000", 5, "https://z.example/x"), ("b", "20240229120000", 5, "https://z.example/x"),
        ("b", "20240229123001", 5, None),
    ]
    clicks = spark.createDataFrame(rows, "ip string, time string, course_id int, referer string")
    assert {tuple(r) for r in V.visits_by_source(clicks).collect()} == {
        (None, "19691231235959", "19700101002959", "", 2, 1, 1),
        ("a", "00010101000000", "00010101000000", "", 1, 0, 0),
        ("a", "99991231235959", "99991231235959", "b.example", 1, 1, 1),
        ("b", "20240229120000", "20240229120000", "z.example", 2, 2, 1),
        ("b", "20240229123001", "20240229123001", "", 1, 1, 1),
    }
    assert V.visits_by_source(clicks.limit(0)).collect() == []


def test_visits_shuffle_each_time_once(spark):
    clicks = spark.createDataFrame([], "ip string, time string, course_id int, referer string")
    plan = V.visits_by_source(clicks)._jdf.queryExecution().executedPlan().toString()
    by_ip = re.search(r"Exchange hashpartitioning\(ip#\d+, \d+\).*\n\W*Project \[(.*)\]", plan)
    assert re.findall(r"(\w+)#\d+L?(?:,|$)", by_ip[1]) == ["ip", "first", "last", "host", "requests", "course_clicks", "courses"]


def test_courses_clicked_together(spark):
    seen = {"a": (1, 2, 3, 2), "b": (2, 1), "c": (3, 2), "d": (4,)}
    lines = log(spark, *((ip, "2024-03-01 10:00:00", f"/class/{c}.html", "-") for ip, courses in seen.items() for c in courses))
    clicks = P.course_clicks(P.parse_click_log(lines))
    got = sorted(tuple(r) for r in V.courses_clicked_together(clicks).collect())
    assert got == [(1, 1, 2, 2), (1, 2, 3, 1), (2, 1, 1, 2), (2, 2, 3, 2), (3, 1, 2, 2), (3, 2, 1, 1)]
    assert V.courses_clicked_together(clicks, k=1).count() == 3


def test_search_words(spark):
    site = "https://s.example/find?"
    referers = [
        site + "x=1&q= big data &wd=late", site + "q=big data\r", site + "Q=no&faq=no", site + "wd=&q=no", site + "q=a=b?c",
        "https://s.example/q=no", "-",
    ]
    lines = log(spark, *(("a", "2024-03-01 10:00:00", "/class/5.html", r) for r in referers))
    got = sorted(tuple(r) for r in V.search_words_per_course(M.course_click_days(lines)).collect())
    assert got == [("20240301", 5, "a=b?c", 1), ("20240301", 5, "big data", 2)]


def test_returning_visitors(spark):
    lines = log(
        spark,
        ("a", "2024-02-29 10:00:00", "/", "https://first.example/x"),
        ("a", "2024-02-29 11:00:00", "/class/5.html", "-"),
        ("a", "2024-02-29 11:00:00", "/class/6.html", "https://z.example/x"),
        ("a", "2024-03-01 09:00:00", "/class/6.html", "https://b.example/x"),
        ("b", "2024-03-01 09:00:00", "/class/6.html", "https://z.example/x"),
        ("b", "2024-03-02 09:00:00", "/", "-"),
        ("", "2024-03-02 09:00:00", "/class/6.html", "-"),
    )
    got = V.returning_visitors_by_source(P.course_clicks(P.parse_click_log(lines)))
    assert {tuple(r) for r in got.collect()} == {("z.example", 2, 1, 4), ("", 1, 0, 1)}


def test_robots_and_redelivered_lines_are_no_real_clicks(spark):
    lines = log(
        spark,
        *[("busy", "2024-03-01 09:00:00", path, "-") for path in ("/class/5.html", "/class/5.html", "/")],
        ("busy", "2024-03-02 09:00:00", "/class/5.html", "-"),
        *[("-", "2024-03-01 09:00:00", "/class/5.html", "-")] * 3,
        *[("calm", "2024-03-01 09:00:00", "/class/5.html", "-")] * 2,
    )
    again = lines.where("line_no IN (0, 2, 8)")
    got = V.real_course_clicks(P.parse_click_log(lines.unionByName(again).unionByName(again)), limit=2)
    assert {tuple(r) for r in got.collect()} == {("20240301", 5, 11, 4, 2, 5), ("20240302", 5, 1, 0, 0, 1)}
