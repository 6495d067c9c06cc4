"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage
visible to every executor.  Only a local session without that setting gets a
private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: The most rows of whole texts that a Python worker gets at once.
TEXT_BATCH = 500


def configure(spark: SparkSession) -> SparkSession:
    """Settings the jobs rely on: UTC display of timestamps and adaptive
    execution (runtime join selection, partition coalescing, skew splits)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def limit_text_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers ``TEXT_BATCH`` at a time where the session
    allows more.

    A batch exists several times over, in the executor and in its worker, and
    neither returns all of that memory; Spark's 10,000 rows are too many when
    each holds a whole text.  Results don't depend on it.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXT_BATCH:
        spark.conf.set(key, TEXT_BATCH)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session; when it is unset, a local session gets a fresh
    temporary folder and a cluster session is refused.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktally-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
