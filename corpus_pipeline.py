"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept.  Between stages
the documents are written as Parquet on shared storage and read again, so a
failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.decontamination import without_benchmark
from clicktally.llm.line_runs import without_repeated_lines
from clicktally.llm.mixing import mix_sources
from clicktally.llm.near_duplicates import near_duplicates
from clicktally.llm.staging import staged
from clicktally.llm.toxicity import learn_toxicity, without_toxic
from clicktally.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't read like those labelled toxic."""
    return without_toxic(docs, learn_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier place holds; one that
    consists of such lines by more than four fifths goes as a whole."""
    return without_repeated_lines(docs, min_left=0.2)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of those that
    are equal in doc_id and text; rows without a doc_id belong to no group and
    stay."""
    extra = near_duplicates(docs).where("NOT kept").select("doc_id")
    once = (
        docs.where("doc_id IS NOT NULL")
        .groupBy("doc_id", F.xxhash64("text"))
        .agg(F.min(F.struct(*docs.columns)).alias("row"))
        .select("row.*")
    )
    return once.join(extra, "doc_id", "left_anti").select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.  Items of one to four
    words, such as short answers, stand in many clean documents; they count only
    next to a longer passage, which drops the document anyway."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"), shortest=5)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row with its text for each use of a document.

    Each of several equal rows is used as often as a single one would be.  A
    row without a doc_id can't be found again and takes no part.
    """
    docs = docs.where("doc_id IS NOT NULL")
    return mix_sources(docs).distinct().join(docs.select("doc_id", "text", "lang"), "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark),
    ("source mix", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
