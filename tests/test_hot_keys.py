"""Exact results when one key holds a third of all rows.

The lines, cells and probes here are made up for the test: one course,
one referring host, one stored cell and one probed key each take a third
of their table.  Results are compared with plain-Python counts, with
broadcast joins off and skew thresholds low so the shuffle and skew-split
paths are the ones that run.
"""

from __future__ import annotations

import struct
from collections import Counter

import pytest

from clicktally.functions import cells as C
from clicktally.operators import counters as K
from clicktally.operators import metrics as M
from clicktally.sources.tables import CELL_PUTS, COUNT_PROBES, COUNTER_CELLS

TAB = "\t"
HOT_COURSE, HOT_HOST = 7, "tides.example"
HOSTS = ["moss.example", "fern.example:444", "a_b.example"]


def line(ip, day, course, referer):
    return TAB.join([ip, f"2034-05-{day:02d} 10:00:00", f'"GET /class/{course}.html HTTP/1.1"', "200", referer])


def made_up_lines(n=3000):
    rows = []
    for i in range(n):
        day = 9 + i % 2
        if i % 3 == 0:
            day, course, referer = 9, HOT_COURSE, f"https://{HOT_HOST}/tables/7"
        else:
            course = 1 + i % 40
            referer = "-" if i % 5 == 0 else f"http://{HOSTS[i % 3]}/q?x={i}"
        rows.append(("made-up.log", i, line(f"10.0.{i % 7}.{i % 11}", day, course, referer)))
    rows.append(("made-up.log", n, "too\tfew"))  # rejected: fewer than five fields
    return rows


def expected_counts(rows):
    course, search = Counter(), Counter()
    for _, _, value in rows:
        fields = value.split(TAB)
        if len(fields) < 5:
            continue
        day = fields[1][:10].replace("-", "")
        course_id = int(fields[2].split(" ")[1].split("/")[2].split(".")[0])
        course[(day, course_id)] += 1
        if fields[4] != "-":
            search[(day, fields[4].split("/")[2], course_id)] += 1
    return course, search


@pytest.fixture
def shuffle_only(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_course_and_host_counts(shuffle_only):
    spark = shuffle_only
    rows = made_up_lines()
    lines = spark.createDataFrame(rows, "log_file string, line_no long, value string").repartition(8)
    days = M.course_click_days(lines)
    want_course, want_search = expected_counts(rows)
    got_course = {(r.day, r.course_id): r.click_count for r in M.daily_course_clicks(days).collect()}
    got_search = {(r.day, r.host, r.course_id): r.click_count for r in M.daily_search_course_clicks(days).collect()}
    assert got_course == dict(want_course)
    assert got_search == dict(want_search)
    assert max(want_course.values()) * 3 >= sum(want_course.values()) - 2


def counter(n):
    return struct.pack(">q", n)


def test_hot_probe_key_and_hot_cell(shuffle_only):
    spark = shuffle_only
    table = C.COURSE_TABLE
    stored = [(table, f"20340509_{k}", "info", "click_count", v, counter(k * 10 + v))
              for k in range(1, 200) for v in (1, 2)]
    cells = spark.createDataFrame(stored, COUNTER_CELLS).repartition(8)
    hot_key = "20340509_7"
    probes = [(i, table, hot_key if i % 3 == 0 else f"20340509_{i % 250}", None) for i in range(3000)]
    probe_df = spark.createDataFrame(probes, COUNT_PROBES).repartition(8)
    newest = {k: int.from_bytes(b, "big", signed=True) for _, k, _, _, _, b in stored}
    want = {i: newest.get(k, 0) for i, _, k, _ in probes}
    answers = K.lookup_counts(probe_df, cells, table)
    rows = answers.collect()
    assert len(rows) == len(probes)
    assert {r.probe_id: r.click_count for r in rows} == want
    assert "skew=true" in answers._jdf.queryExecution().executedPlan().toString()

    puts = [(p, table, hot_key, "info", "click_count", str(p), p // 3) for p in range(0, 3000, 3)]
    puts_df = spark.createDataFrame(puts, CELL_PUTS).repartition(8)
    result = K.put_cells(cells, puts_df).where(f"row_key = '{hot_key}'").collect()
    assert len(result) == 1
    assert bytes(result[0].cell_value) == str(max(p for p, *_ in puts)).encode("ascii")


def test_lookup_without_probes(spark):
    cells = spark.createDataFrame([(C.COURSE_TABLE, "20340509_1", "info", "click_count", 1, counter(5))], COUNTER_CELLS)
    probes = spark.createDataFrame([], COUNT_PROBES)
    assert K.lookup_counts(probes, cells, C.COURSE_TABLE).collect() == []
