"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicktally.session import new_work_dir


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    The rows are computed once, later steps start from the files instead of
    the whole lineage, and a lost executor costs only its running tasks.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
