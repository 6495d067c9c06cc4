"""Near-duplicate documents by MinHash signatures and a multi-index join.

A document's signature has 32 symbols of 16 bits, one MinHash of its word
shingles each.  Two signatures that differ in at most 15 symbols must have a
chunk, among 8 chunks of 4 symbols, with at most one difference (pigeonhole);
so each chunk is filed four times, with one symbol left out each time, and
every such pair meets under a shared key.  A pair of texts at the default
similarity differs in more than 15 symbols about 1.4 times in 10,000.
Pairs that meet are confirmed on their full shingle sets.

Texts with equal shingle sets are one class and take part once.  Within a key
each class is first compared with the smallest class only; then only classes
that are not yet connected meet each other, so a large group of copies costs
a number of pairs in proportion to its size, and no link between groups that
are still apart is left out.

Documents that share a template below the similarity can crowd a key without
ever linking.  Where more than ``CROWD`` classes share one, they meet by their
rarest shingles instead: two sets that are similar enough always share one of
the first few in any common order, and in an order by frequency the template
comes last.  The shingles that a text has before the first shared one are not in
the other, so two texts with too many of their own don't meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.components import connected_components
from clicktally.llm.hashing import mix, shingle_hashes
from clicktally.llm.staging import staged
from clicktally.session import limit_text_batches

SYMBOLS, CHUNK = 32, 4
#: The most differing symbols for which one chunk has at most one difference.
MAX_DISTANCE = 2 * (SYMBOLS // CHUNK) - 1
#: Bits of the sketch that rules out pairs before their full sets are read.
SKETCH_BITS = 1024
#: Classes under one key beyond which they meet by their rarest shingles.
CROWD = 256
#: Hash buckets whose counts put the shingles in order; the order decides how
#: many pairs meet, never which links are found.
BUCKETS = 1 << 18
_SEEDS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The top 16 bits of the smallest hash under each of the hash functions."""
    lowest = np.full(SYMBOLS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None] * _SEEDS
        part ^= part >> np.uint64(32)
        lowest = np.minimum(lowest, (part * _SEEDS[::-1]).min(axis=0))
    return (mix(lowest) >> np.uint64(48)).astype(np.int32)


def _keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, a key for each chunk and left-out symbol."""
    chunks = signatures.astype(np.uint64).reshape(len(signatures), -1, CHUNK)
    keys = []
    for left_out in range(CHUNK):
        key = np.arange(chunks.shape[1], dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out)
        key = np.broadcast_to(key, chunks.shape[:2])
        for i in range(CHUNK):
            if i != left_out:
                key = mix(key * np.uint64(65599) + chunks[:, :, i])
        keys.append(key)
    return np.concatenate(keys, axis=1).view(np.int64)


def _odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of shingles has hash i.  Two sketches
    differ in no more bits than their sets differ in shingles."""
    counts = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, signatures, sketches = [], [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                shingles = shingle_hashes(text or b"", width)
                sizes.append(len(shingles))
                sets.append(
                    b"".join(
                        np.bitwise_xor.reduce(mix(shingles + np.uint64(i))).tobytes() for i in (1, 2)
                    )
                )
                signatures.append(_signature(shingles) if len(shingles) else None)
                sketches.append(_odd_sketch(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.array(signatures, pa.list_(pa.int32())),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "signature", "sketch"],
            )

    return run


def _file_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = np.asarray(batch.column("signature").flatten()).reshape(-1, SYMBOLS)
        keys = _keys(signatures)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("doc_id").to_numpy(), keys.shape[1])), pa.array(keys.ravel())],
            ["doc_id", "key"],
        )


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            sets = [shingle_hashes(text or b"", width).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"]
            )

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x = np.frombuffer(one.as_buffer(), np.uint64)
                y = np.frombuffer(other.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _bucket_counts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                np.add.at(counts, shingle_hashes(text or b"", width) % np.uint64(BUCKETS), 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    return run


def _rarest_shingles(width: int, percent: int, place: np.ndarray):
    """The first shingles of each text in the common order, as far as the first
    one shared with a similar set can be.  Two sets share no more than the
    shingles from there on; ``reach`` is the size of the largest set for which
    that is enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, reach, counts, sizes = [], [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                shingles = shingle_hashes(text or b"", width)
                size = len(shingles)
                listed = size + 1 - -(-percent * size // 100) if size else 0
                chosen.append(shingles[np.lexsort((shingles, place[shingles % np.uint64(BUCKETS)]))[:listed]])
                reach.append((size - np.arange(listed)) * (100 + percent) // percent - size)
                counts.append(listed)
                sizes.append(size)
            if not counts:
                continue
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(chosen).view(np.int64)),
                    pa.array(np.concatenate(reach)),
                    pa.array(np.repeat(batch.column(0).to_numpy(), counts)),
                    pa.array(np.repeat(batch.column(2).to_numpy(), counts)),
                    pa.array(np.repeat(np.array(sizes, np.int64), counts)),
                ],
                ["shingle", "reach", "doc_id", "part", "size"],
            )

    return run


def _crowded_pairs(members: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of ``members`` (``doc_id``, ``part``) from different
    parts that can be similar enough; all that are, are among them."""
    texts = documents.join(members, "doc_id").select("doc_id", "text", "part")
    counts = texts.mapInArrow(_bucket_counts(width), "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    buckets = counts.toPandas()  # BUCKETS rows at most
    place = np.zeros(BUCKETS, np.uint32)
    place[buckets["bucket"]] = buckets["n"].rank(method="dense")
    rare = staged(
        texts.mapInArrow(
            _rarest_shingles(width, percent, place),
            "shingle bigint, reach bigint, doc_id bigint, part bigint, size bigint",
        ),
        "rare-shingles",
    )
    met = (
        rare.groupBy("shingle")
        .agg(F.min("part").alias("lo"), F.max("part").alias("hi"), F.min("size").alias("least"), F.max("reach").alias("most"))
        .where("lo < hi")
        .select("shingle", "least", "most")
    )
    rare = rare.join(met, "shingle").where("reach >= least AND size <= most").drop("least", "most")
    return (
        rare.alias("x")
        .join(rare.alias("y"), F.expr(
            "x.shingle = y.shingle AND x.part <> y.part AND x.doc_id < y.doc_id AND x.size <= y.reach AND y.size <= x.reach"
        ))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )


def _links(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose full shingle sets are similar enough."""
    pairs = staged(pairs.distinct(), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = staged(
        documents.join(wanted, "doc_id", "left_semi").mapInArrow(
            _shingle_sets(width), "doc_id bigint, shingles binary"
        ),
        "shingle-sets",
    )
    return (
        pairs.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .mapInArrow(_confirm(percent), "a bigint, b bigint")
    )


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Documents link when 100 * intersection >= ``percent`` * union, over
    distinct runs of ``width`` words (A-Z in lower case); groups are the
    connected components of the links.  One row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id of the group) and
    ``kept`` (whether it is that document).

    Null, empty and blank texts have no shingles and link with nothing, not
    even each other.  Repeated rows give repeated results.  Rows without a
    doc_id are returned with a null component and kept.  Other columns of the
    input, whatever their names, are ignored; an empty table gives an empty
    result.  ``percent`` below 80 would need a longer signature and is refused.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be between 80 and 100")
    limit_text_batches(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    described = staged(
        documents.mapInArrow(
            _describe(width),
            "doc_id bigint, n_shingles bigint, set_key binary, signature array<int>, sketch array<bigint>",
        ),
        "signatures",
    )
    classes = staged(
        described.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature"), F.min("sketch").alias("sketch")),
        "classes",
    )
    keys = staged(
        classes.select("doc_id", "signature").mapInArrow(_file_keys, "doc_id bigint, key bigint"), "keys"
    )
    shared = staged(
        keys.join(
            keys.groupBy("key")
            .agg(F.min("doc_id").alias("center"), F.count("*").alias("n"))
            .where("n > 1"),
            "key",
        ).select("key", "doc_id", "center"),
        "shared-keys",
    )
    # 100 * shared >= percent * union, written for the number of shingles that
    # only one of the two sets has; the sketches differ in no more bits.
    unlike = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64))
    near = (unlike * (200 - (100 - percent)) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)) & F.expr(
        f"size(filter(zip_with(sig_a, sig_b, (x, y) -> x <> y), d -> d)) <= {MAX_DISTANCE}"
    )
    side = {
        x: classes.select(
            F.col("doc_id").alias(x), F.col("signature").alias(f"sig_{x}"),
            F.col("sketch").alias(f"sketch_{x}"), F.col("n_shingles").alias(f"n_{x}"),
        )
        for x in "ab"
    }

    first = shared.where("doc_id <> center").select(F.col("center").alias("a"), F.col("doc_id").alias("b"))
    first = first.distinct().join(side["a"], "a").join(side["b"], "b").where(near).select("a", "b")
    links = staged(_links(first, documents, width, percent), "links")
    groups = staged(connected_components(links), "groups")

    grouped = (
        shared.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .withColumn("part", F.coalesce("component", "doc_id"))
        .join(side["a"].withColumnRenamed("a", "doc_id"), "doc_id")
    )
    split = grouped.groupBy("key").agg(
        F.min("part").alias("lo"), F.max("part").alias("hi"), (F.count("*") > CROWD).alias("crowded")
    )
    grouped = staged(
        grouped.join(split.where("lo < hi").select("key", "crowded"), "key").select(
            "key", "crowded", "doc_id", "center", "part", "sig_a", "sketch_a", "n_a"
        ),
        "split-keys",
    )
    crowd = staged(grouped.where("crowded").select("doc_id", "part").distinct(), "crowd")
    grouped = grouped.where("NOT crowded")
    one = grouped.select(
        "key", F.col("doc_id").alias("a"), F.col("part").alias("part_a"), "center", "sig_a", "sketch_a", "n_a"
    )
    other = grouped.select(
        "key", F.col("doc_id").alias("b"), F.col("part").alias("part_b"),
        F.col("sig_a").alias("sig_b"), F.col("sketch_a").alias("sketch_b"), F.col("n_a").alias("n_b"),
    )
    # Pairs with the key's smallest class were settled above.
    second = one.join(
        other, (one["key"] == other["key"]) & (F.col("part_a") < F.col("part_b"))
        & (F.col("a") != F.col("center")) & (F.col("b") != F.col("center")) & near,
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    if not crowd.isEmpty():
        met = _crowded_pairs(crowd, documents, width, percent)
        second = second.unionByName(met.join(side["a"], "a").join(side["b"], "b").where(near).select("a", "b"))
    links = links.unionByName(_links(second, documents, width, percent))
    groups = connected_components(links)

    by_class = classes.select("set_key", "n_shingles", F.col("doc_id").alias("id")).join(groups, "id", "left")
    return described.join(
        by_class.select("set_key", "n_shingles", F.coalesce("component", "id").alias("class_component")),
        ["set_key", "n_shingles"],
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("class_component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("class_component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
