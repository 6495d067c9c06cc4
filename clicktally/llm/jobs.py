"""Named corpus jobs of ``(spark, folder)``, each returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.cover_tree import near_vectors
from clicktally.llm.decontamination import benchmark_passages
from clicktally.llm.fill_in_middle import fill_in_middle, with_restored_text
from clicktally.llm.licenses import find_licenses
from clicktally.llm.line_runs import kept_text, mark_repeated_lines
from clicktally.llm.main_text import ArticleModel, labelled_pages, main_texts
from clicktally.llm.mixing import mix_sources
from clicktally.llm.near_duplicates import near_duplicates
from clicktally.llm.repeated_bytes import cut_repeated_bytes
from clicktally.llm.secrets import find_secrets, spans_text
from clicktally.llm.token_counts import read_pieces, token_counts
from clicktally.llm.toxicity import learn_toxicity, toxicity
from clicktally.llm.whitening import whiten
from clicktally.sources.tables import read_table


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document, over the 32,000 pieces of the
    tokenizer file in the folder that TOKENIZER_DIR names."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(read_table(spark, folder, "documents"), pieces)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels;
    the documents of the last quarter are marked as held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = toxicity(documents, learn_toxicity(documents, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "terms", "nearest_example",
    )


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with a digest of the sure ones."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.concat("base", "linked")).alias("spans"),
    )


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier run of lines."""
    marked = mark_repeated_lines(read_table(spark, folder, "documents"))
    return marked.select(
        "row.doc_id", F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"), F.size("repeated").alias("n_removed"),
        kept_text().alias("text"),
    )


def draw_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix of all sources, near to equal weights, no source being
    used more than four times."""
    return mix_sources(read_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_texts(read_table(spark, folder, "pages"), ArticleModel(labelled_pages()))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes that repeat 100 earlier ones."""
    return cut_repeated_bytes(read_table(spark, folder, "documents")).drop("kept")


def write_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle forms of half of the documents: digests of each
    output and of the text restored from it."""
    examples = with_restored_text(fill_in_middle(read_table(spark, folder, "documents")))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading components of every embedding, each of variance 1."""
    whitened = whiten(read_table(spark, folder, "embeddings"))
    # Above 64 bits, which takes tens of millions of vectors, the sum is null.
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses in every document.  The score is 1 for exact license wording,
    0.5 where a license is only named, else 0."""
    found = find_licenses(read_table(spark, folder, "documents"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return found.select(
        "doc_id", "n_words", F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"), F.array_max("mentions.word").alias("last_word"),
        labels("mentions.label").alias("base_labels"), labels("mentions.label", "licenses.label").alias("labels"),
        F.when(F.size("licenses") > 0, 1.0).when(F.size("mentions") > 0, 0.5).otherwise(0.0).alias("score"),
        "licenses",
    )
