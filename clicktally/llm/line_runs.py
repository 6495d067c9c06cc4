"""Repeated runs of lines, by prefix doubling over line ids.

Each line is named by a hash.  Doubling names gives every suffix of a
document's line sequence a name for its first 1, 2, 4, ... lines, and from
those the name of its shortest prefix of at least ``min_chars`` characters.
Suffixes that share such a name share a long enough common prefix; the first
of them in document order stays and the lines of the others are deleted.  The
same is done from the end of the documents backwards, so every line of a
repeated run is reached, its last short lines too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.staging import staged

#: Characters of a run, with line ends, from which on it counts: two or three
#: short words.  Blank lines and closing brackets repeat without being copies.
MIN_CHARS = 10


def _run_names(lines: Column, min_chars: int) -> Column:
    """For each line the name of the shortest run from it that is long enough,
    and the number of lines in it; a null name where the document ends first."""
    base = F.transform(
        lines, lambda x: F.struct(F.xxhash64(x).alias("name"), (F.length(x) + 1).cast("long").alias("chars"))
    )
    return F.transform(F.array(base), lambda level: _lifted(level, 0, min_chars))[0]


def _lifted(level: Column, k: int, min_chars: int) -> Column:
    """Names of runs that start at each line, found from the longest doubled
    names down to single lines."""
    step = 1 << k
    empty = F.struct(
        F.lit(0).alias("lines"), F.lit(0).cast("long").alias("chars"), F.lit(0).cast("long").alias("name")
    )
    if step > min_chars:
        return F.transform(level, lambda x: empty)

    def double(x: Column, i: Column) -> Column:
        after = F.get(level, i + step)
        return F.struct(F.xxhash64(x["name"], after["name"]).alias("name"), (x["chars"] + after["chars"]).alias("chars"))

    above = F.transform(F.array(F.transform(level, double)), lambda up: _lifted(up, k + 1, min_chars))[0]

    def extend(run: Column, i: Column) -> Column:
        part = F.get(level, i + run["lines"])
        longer = F.struct(
            (run["lines"] + step).alias("lines"),
            (run["chars"] + part["chars"]).alias("chars"),
            F.xxhash64(run["name"], part["name"]).alias("name"),
        )
        if k:  # stay short of min_chars; the last single line completes the run
            return F.when(run["chars"] + part["chars"] < min_chars, longer).otherwise(run)
        short = run["chars"] + part["chars"] < min_chars
        last = F.get(level, i + run["lines"] + 1)
        return F.when(
            short,
            F.struct(
                (run["lines"] + 2).alias("lines"),
                (run["chars"] + part["chars"] + last["chars"]).alias("chars"),
                F.xxhash64(F.xxhash64(run["name"], part["name"]), last["name"]).alias("name"),
            ),
        ).otherwise(longer)

    return F.transform(above, extend)


def mark_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """All rows of ``documents`` as the struct ``row``, with their ``lines``
    and ``repeated``, the numbers of the lines to delete.

    A line is repeated when it lies in a run of consecutive lines, at least
    ``min_chars`` characters long with line ends, that also starts earlier: in
    a document with a smaller doc_id or higher up in the same one.  A null
    text has no lines.  A null doc_id comes before all others.  Rows that are
    equal in doc_id and text are one document delivered again and keep the
    same lines.
    """
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("bigint").alias("doc"),
        F.xxhash64(F.col("text").cast("string")).alias("version"),
        F.split(F.col("text").cast("string"), "\n", -1).alias("lines"),
    )
    size = F.size("lines")
    ahead = F.transform(
        _run_names(F.col("lines"), min_chars),
        lambda r, i: F.struct(r["name"].alias("name"), r["chars"].alias("chars"), i.alias("first"), r["lines"].alias("n")),
    )
    back = F.transform(
        _run_names(F.reverse("lines"), min_chars),
        lambda r, i: F.struct(
            F.xxhash64(r["name"]).alias("name"), r["chars"].alias("chars"),
            (size - i - r["lines"]).alias("first"), r["lines"].alias("n"),
        ),
    )
    # A line that is long enough alone is the same run from either end.
    back = F.filter(back, lambda r: r["n"] > 1)
    runs = staged(
        rows.select("doc", "version", F.explode(F.concat(ahead, back)).alias("run"))
        .where("run.chars IS NOT NULL")
        .select("doc", "version", "run.name", "run.first", "run.n"),
        "line-runs",
    )
    place = F.struct("doc", "version", "first")
    # A table of its own, so that the join below gets its own shuffle: there Spark
    # can split the rows of a very common line, after an aggregation it can't.
    firsts = staged(
        runs.groupBy("name")
        .agg(F.min(place).alias("original"), F.max(place).alias("latest"))
        .where("original < latest")
        .select("name", "original"),
        "repeated-runs",
    )
    later = (
        runs.join(firsts, "name")
        .where(~place.eqNullSafe(F.col("original")))
        .select("doc", "version", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("line"))
        .groupBy("doc", "version")
        .agg(F.collect_set("line").alias("repeated"))
    )
    same = reduce(lambda a, b: a & b, (rows[c].eqNullSafe(later[c]) for c in ("doc", "version")))
    return rows.join(later, same, "left").select(
        "row", "lines", F.coalesce("repeated", F.expr("cast(array() as array<int>)")).alias("repeated")
    )


def kept_text() -> Column:
    """The text of the lines that stay, for rows of :func:`mark_repeated_lines`."""
    every = F.when(F.size("lines") > 0, F.sequence(F.lit(0), F.size("lines") - 1))
    kept = F.transform(F.array_except(every, "repeated"), lambda i: F.get(F.col("lines"), i))
    return F.when(F.size("repeated") == 0, F.col("row.text")).otherwise(F.array_join(kept, "\n"))


def without_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_left: float = 0.0) -> DataFrame:
    """``documents``, all columns kept, without repeated lines.

    A document that is left without text because of that goes, as does one that
    keeps less than ``min_left`` of its characters: what is left of a copy with
    a few changed lines is a fragment without its context.
    """
    marked = mark_repeated_lines(documents, min_chars)
    rest = marked.select(
        F.col("row").withField("text", kept_text()).alias("row"), "repeated", F.length("row.text").alias("chars")
    )
    left = (F.trim("row.text") != "") & (F.length("row.text") >= F.col("chars") * min_left)
    return rest.where((F.size("repeated") == 0) | left).select("row.*")
