"""The topic-fed streaming jobs against SQL over the decoded records.

Records are decoded in Python (``bytes.decode`` with replacement follows the
same maximal-subpart rule as the jobs), loaded into DuckDB as a table of
lines, and parsed with the result SQL of the batch jobs.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pandas as pd
import pytest

from clicktally.plans import topics
from clicktally.plans.clicks import PARSED_LINES_SQL, REJECTED_LINE_SUMMARY_SQL
from clicktally.plans.counters import INCREMENT_COURSE_COUNTS_SQL, INCREMENT_SEARCH_COUNTS_SQL
from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    records = con.execute(
        f"SELECT topic, record_offset, append_time, msg_value FROM read_parquet('{folder}/topic_records.parquet') "
        "WHERE topic IN ('edge-weblog', 'app-weblog') AND msg_value IS NOT NULL"
    ).fetchdf()
    lines = pd.DataFrame({
        "log_file": records["topic"],
        "line_no": records["record_offset"],
        "landed_at": records["append_time"],
        "value": [bytes(v).decode("utf-8", "replace") for v in records["msg_value"]],
    })
    con.register("access_log", lines)
    con.execute(f"CREATE VIEW counter_cells AS SELECT * FROM read_parquet('{folder}/counter_cells.parquet')")
    yield con
    con.close()


def expected(duck, tail):
    return Counter(tuple(r) for r in duck.execute("WITH " + PARSED_LINES_SQL.strip() + "\n" + tail).fetchall())


def got(df):
    out = Counter()
    for row in df.collect():
        out[tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in row)] += 1
    return out


def test_message_payload_matches_python_decoding(spark, folder, duck):
    rows = duck.execute(
        f"SELECT topic, topic_partition, record_offset, msg_value FROM read_parquet('{folder}/topic_records.parquet') "
        "WHERE topic IN ('edge-weblog', 'app-weblog')"
    ).fetchall()
    want = Counter((t, p, o, None if v is None else bytes(v).decode("utf-8", "replace")) for t, p, o, v in rows)
    assert got(topics.message_payload(spark, folder)) == want
