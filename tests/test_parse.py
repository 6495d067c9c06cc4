"""Line classification, the click table and its quarantine."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicktally.operators import metrics as M
from clicktally.operators import parse as P
from clicktally.sources.tables import read_table
from conftest import data_dir

T = "\t"

# Log lines made up for the test, each with the outcome it must get.
LINES = [
    ("1.1.1.1\t2032-11-30 04:51:36\t\"POST /class/1.html HTTP/1.1\"\t200\t-\textra", None),
    ("not-an-ip\t2032-11-30 04:51:36\t\"GET /class/1.html HTTP/1.1\"\t200\t\textra", None),
    ("1.1.1.1\t2032-11-30 04:51:36\t\"GET /class/1.html HTTP/1.1\"\t200\t-\r", None),
    ("1.1.1.1\t2032-11-30 04:51:36\t\"GET /class/1.html HTTP/1.1\"\t200\t\r", None),
    ("", "too_few_fields"),
    ("\t\t\t\t", "too_few_fields"),
    ("1.1.1.1\t2032-11-30 04:51:36\t\"GET /class/1.html HTTP/1.1\"\t200\t", "too_few_fields"),
    ("1.1.1.1\t2032-11-30 04:51:36\t\"GET \t200\t-", "bad_request"),
    ("1.1.1.1\t2032-11-30 04:51:36\t\"GET /class/77 HTTP/1.1\"\t200\t-", "bad_course_id"),
    ("1.1.1.1\tyesterday\t\"GET /class/1.html HTTP/1.1\"\t200\t-", "bad_time"),
    ("1.1.1.1\tyesterday\t\"GET /class/x.html HTTP/1.1\"\tOK\t-", "bad_course_id"),
    ("1.1.1.1\t2032-11-30 04:51:36\t\"GET /pages/help HTTP/1.1\"\tOK\t-", "bad_status"),
    ("1.1.1.1\t2032-11-30 04:51:36\t\"GET /class/1.html HTTP/1.1\"\t 200\t-", "bad_status"),
    ("1.1.1.1 2032-11-30 04:51:36 \"GET /class/1.html HTTP/1.1\" 200 -", "too_few_fields"),
]


def lines_frame(spark, values):
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, value string")


def test_reasons_in_order(spark):
    df = lines_frame(spark, [v for v, _ in LINES])
    got = {r.line_no: r.reason for r in P.classify_lines(df).select("line_no", "reason").collect()}
    assert [got[i + 1] for i in range(len(LINES))] == [r for _, r in LINES]


def test_click_columns(spark):
    df = lines_frame(spark, [LINES[0][0], LINES[2][0], LINES[3][0]])
    rows = P.parse_click_log(df).orderBy("line_no").collect()
    assert [(r.ip, r.time, r.course_id, r.status_code, r.referer) for r in rows] == [
        ("1.1.1.1", "20321130045136", 1, 200, "-"),
        ("1.1.1.1", "20321130045136", 1, 200, "-\r"),
        ("1.1.1.1", "20321130045136", 1, 200, "\r"),
    ]


def test_split_fields_rules(spark):
    df = lines_frame(spark, ["a\tb\t\tc\t\t", "", "\t\t", "\tb", "a\tb\tc\td\te\tf\tg", "x\r"])
    rows = P.split_log_fields(df).orderBy("line_no").collect()
    assert [r.n_fields for r in rows] == [4, 0, 0, 2, 7, 1]
    assert (rows[0].ip, rows[0].raw_time, rows[0].request, rows[0].status_text, rows[0].referer) == (
        "a", "b", "", "c", None)
    assert rows[1].ip is None
    assert (rows[3].ip, rows[3].raw_time) == ("", "b")
    assert rows[4].referer == "e"
    assert rows[5].ip == "x\r"


def test_every_line_lands_once(spark):
    lines = read_table(spark, data_dir("odd"), "access_log")
    total = lines.count()
    good = P.parse_click_log(lines).count()
    bad = P.quarantine_bad_lines(lines).count()
    assert good + bad == total
    assert P.quarantine_bad_lines(lines).where(F.col("reason").isNull()).count() == 0


def test_golden_day_counts(spark):
    # Lines made up for the test: time of day, course page and referer.
    clicks = [
        ("2032-11-30 00:00:00", "/class/9.html", "-"),
        ("2032-11-30 13:00:05", "/class/9.html?page=2", "https://Baking.example/rye/sourdough"),
        ("2032-11-30 23:59:59", "/class/09.5.html", "https://Baking.example/rye/"),
        ("2032-12-01 00:00:00", "/class/9.html", "https://baking.example/rye/"),
        ("2032-12-01 08:30:00", "/class/0.html", "https://baking.example/rye/"),
        ("2032-12-01 08:31:00", "/class/700.html", "android-app://org.example.mail/"),
        ("2032-12-01 08:32:00", "/classes", "https://baking.example/rye/"),
    ]
    values = [f'192.0.2.{i}\t{time}\t"HEAD {path} HTTP/1.0"\t304\t{referer}' for i, (time, path, referer) in enumerate(clicks)]
    counted = M.course_click_days(lines_frame(spark, values))
    q1 = {(r.day, r.course_id): r.click_count for r in M.daily_course_clicks(counted).collect()}
    q2 = {(r.day, r.host, r.course_id): r.click_count for r in M.daily_search_course_clicks(counted).collect()}
    assert q1 == {("20321130", 9): 3, ("20321201", 9): 1, ("20321201", 700): 1}
    assert q2 == {("20321130", "Baking.example", 9): 2, ("20321201", "baking.example", 9): 1}


field_text = st.text(alphabet=st.characters(blacklist_characters="\t\n\r", blacklist_categories=("Cs",)), max_size=12)
path_text = st.text(alphabet=st.characters(blacklist_characters="\t\n\r ", blacklist_categories=("Cs",)), max_size=12)
times = st.datetimes(min_value=dt.datetime(1, 1, 1)).map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S").rjust(19, "0"))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            field_text,
            times,
            st.one_of(path_text, st.integers(-(2**31), 2**31 - 1).map(lambda n: f"/class/{n}.html")),
            st.integers(-(2**31), 2**31 - 1),
            field_text,
        ),
        min_size=1,
        max_size=25,
    )
)
def test_render_then_parse_round_trip(spark, rows):
    values = [T.join([ip, t, f'"GET {p} HTTP/1.1"', str(s), ref]) for ip, t, p, s, ref in rows]
    first = P.classify_lines(lines_frame(spark, values))
    rendered = M.render_access_log(first).select("log_file", "line_no", F.col("line").alias("value"))
    again = P.parse_click_log(rendered)
    before = {r.line_no: r for r in P.well_formed(first).collect()}
    after = {r.line_no: r for r in again.collect()}
    assert before.keys() == after.keys()
    for key, old in before.items():
        new = after[key]
        assert (new.ip, new.time, new.course_id, new.status_code) == (old.ip, old.time, old.course_id, old.status_code)
        assert new.referer == (old.referer if old.referer != "" else "-")


def test_fail_mode_stops_on_malformed_lines(spark):
    good = [v for v, reason in LINES if reason is None]
    clean = P.parse_click_log(lines_frame(spark, good), on_error="fail")
    assert clean.count() == len(good)
    for value, reason in LINES:
        if reason is None:
            continue
        with pytest.raises(PySparkException, match=reason):
            P.parse_click_log(lines_frame(spark, good + [value]), on_error="fail").count()
    with pytest.raises(ValueError):
        P.parse_click_log(lines_frame(spark, good), on_error="ignore")
