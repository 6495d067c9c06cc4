"""Stored counter tables: decoding, increments, lookups and overwrites."""

from __future__ import annotations

import struct
from collections import Counter

from pyspark.sql import functions as F

from clicktally.functions import cells as C
from clicktally.operators import counters as K
from clicktally.operators import metrics as M
from clicktally.operators import parse as P
from clicktally.plans import counters as PC
from clicktally.sources.tables import CELL_PUTS, COUNTER_CELLS, COUNT_PROBES, read_table
from conftest import data_dir

COURSE, SEARCH = C.COURSE_TABLE, C.SEARCH_TABLE


def counter(n: int) -> bytes:
    return struct.pack(">q", n)


# Cells, probes and puts in these tests are made up for the test.
def cells_frame(spark, rows):
    full = [(t, k, f, q, v, val) for t, k, f, q, v, val in rows]
    return spark.createDataFrame(full, COUNTER_CELLS)


def test_counter_codec_round_trip(spark):
    values = [0, 1, -1, 470, 2**63 - 1, -(2**63), 123456789012]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    encoded = df.select("n", C.encode_counter(F.col("n")).alias("b"))
    rows = encoded.select("n", "b", C.decode_counter(F.col("b")).alias("back")).collect()
    for r in rows:
        assert bytes(r.b) == counter(r.n)
        assert r.back == r.n
    odd = spark.createDataFrame([(b"5",), (b"",), (b"\x00" * 9,)], "b binary")
    assert [r[0] for r in odd.select(C.decode_counter(F.col("b"))).collect()] == [None, None, None]


def test_increment_adds_and_keeps_what_is_no_counter(spark):
    cells = cells_frame(spark, [
        (COURSE, "20310711_8", "info", "click_count", 70, counter(8)),
        (COURSE, "20310711_7", "info", "click_count", 3, b"12"),
        (COURSE, "20310711_6", "info", "note", 3, b"text"),
        (COURSE, "20310711_5", "info", "click_count", 50, counter(5)),
        (SEARCH, "20310711_8", "info", "click_count", 50, counter(1)),
    ])
    clicks = spark.createDataFrame(
        [(COURSE, "20310711_8", 8), (COURSE, "20310711_9", 9), (COURSE, "20310711_6", 1), (COURSE, "20310711_7", 1)],
        "table_name string, row_key string, click_count bigint",
    )
    got = {(r.table_name, r.row_key, r.qualifier): (r.version, bytes(r.cell_value)) for r in K.clicks_added(cells, clicks, 60).collect()}
    assert got == {
        (COURSE, "20310711_8", "click_count"): (71, counter(16)),
        (COURSE, "20310711_7", "click_count"): (3, b"12"),
        (COURSE, "20310711_6", "note"): (3, b"text"),
        (COURSE, "20310711_6", "click_count"): (60, counter(1)),
        (COURSE, "20310711_5", "click_count"): (50, counter(5)),
        (COURSE, "20310711_9", "click_count"): (60, counter(9)),
        (SEARCH, "20310711_8", "click_count"): (50, counter(1)),
    }
    assert [r.row_key for r in K.not_counter_keys(K.stored_totals(cells)).collect()] == ["20310711_7"]


def test_lookup_zero_null_and_exact_keys(spark):
    cells = cells_frame(spark, [
        (COURSE, "20310711_8", "info", "click_count", 1, counter(8)),
        (COURSE, "20310711_5", "info", "click_count", 1, counter(3)),
        (COURSE, "20310711_5", "info", "click_count", 2, b"7"),
        (SEARCH, "20310711_beans.roastery.example:81_8", "info", "click_count", 1, counter(8)),
        (SEARCH, "20310711_a_b_8", "info", "click_count", 1, counter(2)),
        (COURSE, "20310711_9", "meta", "click_count", 1, counter(9)),
    ])
    probes = spark.createDataFrame([
        (1, COURSE, "20310711_8", None), (2, COURSE, "20310711_404", None), (3, COURSE, None, None),
        (4, COURSE, "20310711_8 ", None), (5, COURSE, "20310711_5", None), (6, COURSE, "20310711_8", None),
        (7, COURSE, "20310711_9", None), (8, SEARCH, "20310711_BEANS.roastery.example:81_8", None),
        (9, SEARCH, "20310711_a_b_8", None), (10, SEARCH, "20310711_beans.roastery.example:81_8", None),
    ], COUNT_PROBES)
    course = {r.probe_id: r.click_count for r in K.lookup_counts(probes, cells, COURSE).collect()}
    search = {r.probe_id: r.click_count for r in K.lookup_counts(probes, cells, SEARCH).collect()}
    assert course == {1: 8, 2: 0, 3: 0, 4: 0, 5: None, 6: 8, 7: 0}
    assert search == {8: 0, 9: 2, 10: 8}


def test_put_cells_last_write_wins(spark):
    cells = cells_frame(spark, [
        (COURSE, "20310711_88", "info", "click_count", 10, counter(2)),
        (COURSE, "20310711_89", "info", "click_count", 10, counter(4)),
        (COURSE, "20310711_90", "info", "click_count", 10, counter(6)),
        (COURSE, "20310711_91", "info", "click_count", 10, counter(8)),
    ])
    puts = spark.createDataFrame([
        (1, COURSE, "20310711_88", "info", "click_count", "2", 1),
        (2, COURSE, "20310711_88", "info", "click_count", "5", 20),
        (3, COURSE, "20310711_89", "info", "click_count", "x", 10),
        (4, COURSE, "20310711_90", "info", "click_count", "y", 9),
        (5, COURSE, "20310711_92", "info", "owner", "", 3),
        (6, COURSE, "20310711_92", "info", "owner", "second", 3),
    ], CELL_PUTS)
    got = {r.row_key + "/" + r.qualifier: (bytes(r.cell_value), r.version, r.from_put)
           for r in K.put_cells(cells, puts).collect()}
    assert got == {
        "20310711_88/click_count": (b"5", 20, True),
        "20310711_89/click_count": (b"x", 10, True),
        "20310711_90/click_count": (counter(6), 10, False),
        "20310711_91/click_count": (counter(8), 10, False),
        "20310711_92/owner": (b"second", 3, True),
    }


def test_decode_row_keys(spark):
    cells = cells_frame(spark, [
        (COURSE, "20260301_4127", "info", "click_count", 1, counter(3)),
        (COURSE, "20260301_-5", "info", "click_count", 1, counter(1)),
        (SEARCH, "20260301_my_host.example_12", "info", "click_count", 1, counter(4)),
        (SEARCH, "20260301_find.example:8443_7", "info", "click_count", 2, counter(9)),
        (COURSE, "rowkey-test", "info", "click_count", 1, counter(1)),
        (COURSE, "20260301_", "info", "click_count", 1, counter(1)),
        (COURSE, "_4127", "info", "click_count", 1, counter(1)),
        (COURSE, "20260230_1", "info", "click_count", 1, counter(1)),
        (COURSE, "20260301_2147483648", "info", "click_count", 1, counter(1)),
        (SEARCH, "20260301__5", "info", "click_count", 1, counter(1)),
        (SEARCH, "20260301_5", "info", "click_count", 1, counter(1)),
        (COURSE, "20260301_9", "info", "click_count", 1, b"9"),
    ])
    got = {r.row_key: (r.day, r.host, r.course_id, r.click_count) for r in K.decode_counter_cells(cells).collect()}
    assert got == {
        "20260301_4127": ("20260301", None, 4127, 3),
        "20260301_-5": ("20260301", None, -5, 1),
        "20260301_my_host.example_12": ("20260301", "my_host.example", 12, 4),
        "20260301_find.example:8443_7": ("20260301", "find.example:8443", 7, 9),
        "rowkey-test": (None, None, None, 1),
        "20260301_": (None, None, None, 1),
        "_4127": (None, None, None, 1),
        "20260230_1": (None, None, None, 1),
        "20260301_2147483648": (None, None, None, 1),
        "20260301__5": (None, None, None, 1),
        "20260301_5": (None, None, None, 1),
        "20260301_9": ("20260301", None, 9, None),
    }


def test_counter_drift_compares_shared_days_only(spark):
    cells = cells_frame(spark, [
        (COURSE, "20340808_1", "info", "click_count", 1, counter(7)),   # day only stored
        (COURSE, "20340809_1", "info", "click_count", 1, counter(2)),   # matches
        (COURSE, "20340809_2", "info", "click_count", 1, counter(5)),   # no clicks: drift -5
        (COURSE, "20340809_3", "info", "click_count", 1, b"x"),         # not a counter
        (SEARCH, "20340809_a.example_1", "info", "click_count", 1, counter(1)),
    ])
    # Log lines made up for the test.
    rows = [
        ("f", 1, "1.1.1.1\t2034-08-09 10:00:00\t\"GET /class/1.html HTTP/1.1\"\t200\t-"),
        ("f", 2, "1.1.1.1\t2034-08-09 10:00:00\t\"GET /class/1.html HTTP/1.1\"\t200\thttp://a.example/x"),
        ("f", 3, "1.1.1.1\t2034-08-09 10:00:00\t\"GET /class/3.html HTTP/1.1\"\t200\t-"),
        ("f", 4, "1.1.1.1\t2034-08-09 10:00:00\t\"GET /class/4.html HTTP/1.1\"\t200\thttp://b.example/y"),
        ("f", 5, "1.1.1.1\t2034-08-10 10:00:00\t\"GET /class/1.html HTTP/1.1\"\t200\t-"),  # day only in logs
    ]
    lines = spark.createDataFrame(rows, "log_file string, line_no bigint, value string")
    got = {(r.table_name, r.row_key): (r.stored_count, r.recomputed_count, r.difference)
           for r in K.counter_drift(K.compared_totals(cells, M.course_click_days(lines))).collect()}
    assert got == {
        (COURSE, "20340809_2"): (5, 0, -5),
        (COURSE, "20340809_4"): (0, 1, 1),
        (SEARCH, "20340809_b.example_4"): (0, 1, 1),
    }


def test_backfill_quarantine_keeps_every_copy(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "access_log")
    PC.run_backfill(lines, scratch)
    written = spark.read.parquet(f"{scratch}/quarantine")
    want = P.quarantine_bad_lines(lines)
    assert Counter(map(tuple, written.select("log_file", "line_no", "value", "reason").collect())) == Counter(
        map(tuple, want.select("log_file", "line_no", "value", "reason").collect())
    )
    copies = want.groupBy("log_file", "line_no").count().where("count > 1").count()
    assert copies > 0
