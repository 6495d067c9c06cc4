"""Mix sources by temperature, as budgets filled with permuted blocks.

A source's weight is its share of all tokens to the power of an exponent:
1 keeps the shares as they are, 0 makes all sources equal.  The search narrows
the exponent down until the mix has the wanted entropy or, if that comes first,
the smallest source is repeated as often as allowed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktally.llm.staging import staged

#: Exponents tried in one pass over the sources, and the number of passes.
TRIED, PASSES = 16, 5
#: Slots that the blocks of each source are dealt into.
SLOTS = 4096


def find_exponent(shares: DataFrame, evenness: float, max_repeats: float, size: float = 1.0) -> float:
    """The largest exponent from 0 to 1 whose mix has ``evenness`` times the
    entropy of equal weights, or the smallest that repeats no source more than
    ``max_repeats`` times when ``size`` times all tokens are drawn.

    ``shares`` has one positive ``share`` for each source.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
        power = [F.pow("share", F.lit(a)) for a in tried]
        sums = shares.agg(
            F.count("*"), F.min("share"), *map(F.sum, power), *(F.sum(p * F.log("share")) for p in power)
        ).first()
        n, least, totals, logs = sums[0], sums[1], sums[2 : 3 + TRIED], sums[3 + TRIED :]
        if not n:
            return 1.0

        def fits(i: int) -> bool:
            """Whether exponent i is even enough and still repeats too much or just enough."""
            entropy = math.log(totals[i]) - tried[i] * logs[i] / totals[i]
            repeats = size * least ** (tried[i] - 1) / totals[i]
            return entropy >= evenness * math.log(n) - 1e-12 or repeats > max_repeats

        last = max((i for i in range(TRIED + 1) if fits(i)), default=0)
        low, high = tried[last], tried[min(last + 1, TRIED)]
    return high


def mix_sources(
    documents: DataFrame,
    evenness: float = 0.97,
    max_repeats: float = 4.0,
    size: float = 1.0,
    block_tokens: int = 100_000,
    seed: int = 1,
) -> DataFrame:
    """Draw a training mix: one row for each time a document is used.

    ``size`` times all tokens (runs of characters that are not white space)
    are divided among the sources.  Each source's documents lie in blocks; for
    each ``epoch`` the blocks are put in a new random order and read until the
    source's budget is used up, the last document being the one that reaches
    it.  Returns ``doc_id``, ``source``, ``n_tokens``, ``weight`` of the
    source, ``epoch`` from 0, and ``turn`` from 0 to 1, by which an epoch's
    rows of all sources are to be read.

    A null source is a source of its own.  Documents without tokens are never
    drawn; an empty table gives an empty mix.  Repeated rows and rows without
    a doc_id are drawn like others; other columns are ignored.
    """
    counted = staged(
        documents.select(
            F.col("doc_id").cast("bigint"),
            F.col("source").cast("string"),
            F.regexp_count(F.col("text").cast("string"), F.lit(r"\S+")).cast("bigint").alias("n_tokens"),
        ).where("n_tokens > 0"),
        "token-counts",
    )
    sources = counted.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    sources = staged(sources.withColumn("share", F.col("tokens") / total), "sources")
    exponent = find_exponent(sources, evenness, max_repeats, size)
    scale = sources.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    plan = (
        sources.withColumn("weight", F.pow("share", F.lit(exponent)) / scale)
        .withColumn("drawn", F.col("weight") * size * total / F.col("tokens"))
        .select(
            F.col("source").alias("from"), "tokens", "weight",
            F.floor("drawn").cast("int").alias("full"),
            ((F.col("drawn") - F.floor("drawn")) * F.col("tokens")).alias("rest"),
            F.ceil(F.col("tokens") / block_tokens).alias("n_blocks"),
        )
    )
    placed = staged(
        counted.join(plan, counted["source"].eqNullSafe(plan["from"])).select(
            "doc_id", "source", "n_tokens", "weight", "full", "rest",
            F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("n_blocks")).alias("block"),
        ),
        "blocks",
    )
    # Whole blocks are counted off against the budget first; only the block in
    # which it runs out is looked at document by document.  A large source has
    # very many blocks, so they are dealt into slots: sums over the slots, and
    # within each slot, give the tokens before a block.
    place = F.xxhash64("block", F.first("full"), F.lit(seed))
    blocks = (
        placed.groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"), place.alias("place"))
        .withColumn("slot", F.pmod("place", F.lit(SLOTS)))
    )
    slots = blocks.groupBy(F.col("source").alias("of"), F.col("slot").alias("nth")).agg(F.sum("block_tokens").alias("tokens"))
    slots = slots.withColumn("slots_before", F.coalesce(F.sum("tokens").over(_rows_before(["of"], "nth")), F.lit(0)))
    within = F.coalesce(F.sum("block_tokens").over(_rows_before(["source", "slot"], "place", "block")), F.lit(0))
    blocks = (
        blocks.withColumn("within", within)
        .join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("nth")))
        .select(
            F.col("source").alias("from"), F.col("block").alias("in_block"),
            (F.col("slots_before") + F.col("within")).alias("before"), "block_tokens",
        )
    )
    ended = placed.where("rest > 0").join(
        blocks, placed["source"].eqNullSafe(blocks["from"]) & (placed["block"] == blocks["in_block"])
    )
    whole = ended.where("before + block_tokens <= rest")
    cut = ended.where("before < rest AND before + block_tokens > rest").withColumn(
        "used", F.coalesce(F.sum("n_tokens").over(_rows_before(["source"], F.xxhash64("doc_id", "full"), "doc_id")), F.lit(0))
    )
    partial = whole.unionByName(cut.where("before + used < rest").drop("used")).select(
        "doc_id", "source", "n_tokens", "weight", "block", F.col("full").alias("epoch")
    )
    full = placed.where("full > 0").select(
        "doc_id", "source", "n_tokens", "weight", "block", F.explode(F.sequence(F.lit(0), F.col("full") - 1)).alias("epoch")
    )
    unit = lambda *columns: F.pmod(F.xxhash64(*columns, F.lit(seed)), F.lit(2**31)) / 2**31
    return full.unionByName(partial).select(
        "doc_id", "source", "n_tokens", "weight", "epoch", unit("source", "block", "epoch").alias("turn")
    )


def _rows_before(group: list[str], *order: Column | str) -> WindowSpec:
    return Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
