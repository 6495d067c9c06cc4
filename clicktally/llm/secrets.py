"""Credentials in texts: sure ones by their form, weak ones by their company.

Assignments, access identifiers and long hex strings are reported wherever
they stand.  A user or key name, a key-like string or a service address alone
says little; each is reported only when the part that completes it, a secret
for a name or address and the other way round, stands within the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.staging import staged

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, least characters of the first group, role, and whether the
#: find is weak.  A find that is too short is dropped after matching.
KINDS = [
    ("assign", "(?i:password|passwd|secret|token|api_?key)" + _VALUE, 6, "secret", False),
    ("access", "(AKIA[A-Z0-9]+)", 20, "name", False),
    ("hex", "([0-9a-f]{24,})", 24, "secret", False),
    ("name", "(?i:access_?key_?id|client_?id|account_?id|user_?name|login)" + _VALUE, 3, "name", True),
    ("key", r"(?<![A-Za-z0-9+/=_-])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=_-])", 40, "secret", True),
    ("address", r"""((?:https?|jdbc:[a-z0-9]+|ftp|s3|redis|amqp|mysql|postgres(?:ql)?|mongodb)://[^\s"'<>]+)""", 8, "address", True),
]
#: Parts of one credential stand at most so many characters apart.
SCOPE = 300


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches of the pattern, leftmost first and without overlaps: the lengths
    of the text before each one, of the match, and of its first group."""
    before, match = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    lengths = [F.transform(c, F.length).alias(n) for c, n in ((before, "before"), (match, "match"), (value, "value"))]
    return F.struct(F.lit(kind).alias("kind"), F.when(text.rlike(pattern), F.arrays_zip(*lengths)).alias("parts"))


def _spans(matched: DataFrame) -> DataFrame:
    """One row per find: ``doc``, ``v``, ``span`` and ``role``.  A find stands
    where the lengths before it add up to, so the work follows their number."""
    parts = (
        matched.where(F.exists("matches", lambda m: m["parts"].isNotNull()))
        .select(F.col("doc_id").alias("doc"), F.col("version").alias("v"), "matches")
        .dropDuplicates(["doc", "v"])
        .select("doc", "v", F.inline("matches"))
        .select("doc", "v", "kind", F.posexplode("parts").alias("nth", "part"))
        .select("doc", "v", "kind", "nth", "part.*")
        .where("match IS NOT NULL")
    )
    so_far = Window.partitionBy("doc", "v", "kind").orderBy("nth")
    end = F.sum(F.col("before") + F.col("match")).over(so_far).cast("int")
    constant = lambda i: F.create_map(*(F.lit(x) for kind in KINDS for x in (kind[0], kind[i])))[F.col("kind")]
    return (
        parts.withColumn("end", end)
        .where(F.col("value") >= constant(2))
        .select("doc", "v", F.struct((F.col("end") - F.col("match")).alias("start"), "kind", "end").alias("span"), constant(3).alias("role"))
    )


def find_secrets(documents: DataFrame) -> DataFrame:
    """Credentials in every whole text.

    One row per input row: ``doc_id``, ``base`` (sure finds) and ``linked``
    (weak finds with a complement within ``SCOPE`` characters), both arrays of
    (start, kind, end) in characters, end exclusive.  Null and empty texts
    hold none.  Rows that are equal in doc_id and text get equal results, a
    null doc_id is like any other, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    matched = staged(
        documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.xxhash64(text).alias("version"),
            F.array(*(_matches(text, kind, pattern) for kind, pattern, *_ in KINDS)).alias("matches"),
        ),
        "credential-matches",
    )
    spans = staged(_spans(matched), "credential-parts")
    weak = F.col("span.kind").isin([k for k, *_, weak in KINDS if weak])
    # Parts meet in the stretches of the text that their scopes touch.
    here = spans.select(
        F.col("doc").alias("other_doc"), F.col("v").alias("other_v"), F.col("span").alias("other"), F.col("role").alias("other_role"),
        F.explode(F.sequence(F.expr(f"span.start div {SCOPE}"), F.expr(f"span.end div {SCOPE}"))).alias("stretch"),
    )
    wanted = spans.where(weak).withColumn(
        "near",
        F.explode(F.sequence(F.expr(f"(span.start - {SCOPE}) div {SCOPE} - 1"), F.expr(f"(span.end + {SCOPE}) div {SCOPE}"))),
    )
    linked = wanted.join(
        here,
        F.col("doc").eqNullSafe(F.col("other_doc"))
        & (F.col("v") == F.col("other_v"))
        & (F.col("near") == F.col("stretch"))
        & ((F.col("role") == "secret") != (F.col("other_role") == "secret"))
        & (F.col("other.start") <= F.col("span.end") + SCOPE)
        & (F.col("other.end") >= F.col("span.start") - SCOPE),
        "left_semi",
    )
    reported = (
        spans.where(~weak).unionByName(linked.select(spans.columns))
        .groupBy("doc", "v")
        .agg(*(F.array_sort(F.collect_set(F.when(c, F.col("span")))).alias(n) for c, n in ((~weak, "base"), (weak, "linked"))))
    )
    same = matched["doc_id"].eqNullSafe(reported["doc"]) & (matched["version"] == reported["v"])
    nothing = F.expr("cast(array() as array<struct<start: int, kind: string, end: int>>)")
    return matched.join(reported, same, "left").select(
        "doc_id", F.coalesce("base", nothing).alias("base"), F.coalesce("linked", nothing).alias("linked")
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then in the order of
    ``KINDS``, joined by commas."""
    rank = F.create_map(*(F.lit(x) for i, (k, *_) in enumerate(KINDS) for x in (k, i)))
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s.alias("span")))
    )
    return F.array_join(
        F.transform(ordered, lambda s: F.concat_ws(":", s["span"]["kind"], s["span"]["start"], s["span"]["end"])), ","
    )
