"""Explicit schemas of the input tables and a reader for them.

Schemas are declared, never inferred, so a scan reads only the columns a
plan asks for and a streaming read of the same layout gets the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Lines of landed log files, one row per line.
ACCESS_LOG = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Records of message topics as a topic reader returns them.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("append_time", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

# Bulk read requests against the counter tables.
COUNT_PROBES = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
    ]
)

# Stored cell versions of the counter tables.
COUNTER_CELLS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("cell_value", T.BinaryType()),
    ]
)

# A batch of cell overwrites in request order.
CELL_PUTS = T.StructType(
    [
        T.StructField("put_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("cell_value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

SCHEMAS = {
    "access_log": ACCESS_LOG,
    "topic_records": TOPIC_RECORDS,
    "count_probes": COUNT_PROBES,
    "counter_cells": COUNTER_CELLS,
    "cell_puts": CELL_PUTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
