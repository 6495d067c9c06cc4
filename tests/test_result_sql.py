"""Every job that has result SQL returns exactly the SQL's rows.

The SQL is DuckDB's dialect over views named after the tables; rows are
compared as multisets.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from clicktally.plans import clicks, counters, topics, visitors
from conftest import data_dir

TABLES = ("access_log", "topic_records", "count_probes", "counter_cells", "cell_puts")


def jobs_with_sql():
    for module in (clicks, counters, topics, visitors):
        for name in dir(module):
            job = name[: -len("_SQL")].lower()
            if name.endswith("_SQL") and callable(getattr(module, job, None)):
                yield pytest.param(getattr(module, job), getattr(module, name), id=job)


def normal(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def as_bag(rows):
    return Counter(tuple(normal(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", list(jobs_with_sql()))
def test_job_matches_sql(spark, folder, duck, job, sql):
    got = as_bag(job(spark, folder).collect())
    expected = as_bag(duck.execute(sql).fetchall())
    assert got == expected
