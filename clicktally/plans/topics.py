"""Named batch jobs over the records of the log topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktally.operators import metrics as M
from clicktally.sources import topics as TP
from clicktally.sources.tables import read_table


def read_topics(spark: SparkSession, folder: str, topics: str = TP.DEFAULT_TOPICS) -> DataFrame:
    """Records of a comma-separated list of topics, merged into one input."""
    return TP.read_topics(read_table(spark, folder, "topic_records"), topics)


def message_payload(spark: SparkSession, folder: str, topics: str = TP.DEFAULT_TOPICS) -> DataFrame:
    """The text of each subscribed record, without its key."""
    return TP.message_payload(read_topics(spark, folder, topics))


def batch_record_counts(spark: SparkSession, folder: str, topics: str = TP.DEFAULT_TOPICS) -> DataFrame:
    """Raw subscribed records per 60-second arrival batch."""
    return M.batch_record_counts(read_topics(spark, folder, topics))


# Result SQL (DuckDB) -------------------------------------------------------

READ_TOPICS_SQL = """
SELECT topic, topic_partition, record_offset, append_time, timestamp_type, msg_key, msg_value
FROM topic_records WHERE topic IN ('edge-weblog', 'app-weblog')
"""

BATCH_RECORD_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch_us(append_time) / 60000000) * 60) AS batch_start, count(*) AS record_count
FROM topic_records WHERE topic IN ('edge-weblog', 'app-weblog')
GROUP BY ALL
"""
