"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.storage import stored

def word_count(text: Column) -> Column:
    """Words (runs of characters other than space and \\t..\\r) in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target) for each source of ``sizes`` (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share the total of all sizes.
    A target stops at ``max_repeats`` times its source's size; what is left over is shared again by weight.
    """
    # A source at its limit gets limit = weight x level; the level rises over the sources sorted by limit / weight.
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = limits.withColumn("level", left / open_weight)
    # Levels rise while sources stop at their limit and fall after that, so the right one is the highest.
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def _ranges(rows: int) -> int:
    """As many ranges as each has rows, so neither a range nor the list of ranges grows with the table."""
    return max(1, math.isqrt(rows))


def _running(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``keys`` that sort before a row by (range, *order).

    Rows are summed within their range and ranges are summed beforehand, so no key needs one task.
    """
    totals = df.groupBy(*keys, "range").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("range").alias("_range"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_offset")
    )
    same = F.col("range") == F.col("_range")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = Window.partitionBy(*keys, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(value).over(inside), F.lit(0))
    return df.withColumn(name, local).join(offsets, same).withColumn(name, F.col(name) + F.col("_offset")).drop(
        "_range", "_offset", *[f"_{k}" for k in keys]
    )


def mixed(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    packet_words: int = 256,
) -> DataFrame:
    """(doc_id, text_hash, size, source_size, target, taken) for every row of ``docs`` (doc_id, text, source).

    Each source's documents are shuffled by a hash and sent up to ``max_repeats`` times, in packets of
    ``packet_words`` words.  A packet's virtual finish time is its source's words so far divided by the
    source's target.  The packets of all sources are sorted by that time and cut at the total budget, so
    each source gets its target within about a packet.  ``taken`` counts a document's words before the cut,
    repeats included.  Null and empty texts have size 0 and are never taken.  The shuffle depends only on the
    rows, so a rerun gives the same mix.  An empty table gives an empty table.
    """
    sized = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count(F.col("text")).alias("size")), "sizes"
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    targets = targets.withColumnRenamed("source", "_source")
    place = F.xxhash64("doc_id", "text_hash")
    shuffled = sized.withColumn("place", place).withColumn(
        "range", F.floor((F.col("place") / 2.0**64 + 0.5) * _ranges(sized.count()))
    )
    queued = _running(shuffled, ["source"], ["place", "doc_id", "text_hash"], "size", "before")
    queued = queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "range", "place")
    turns = F.least(F.lit(max_repeats), F.ceil(F.col("target") / F.greatest("source_size", F.lit(1)))).cast("int")
    packets = F.ceil(F.col("size") / packet_words).cast("int")
    queued = stored(queued.withColumn("turns", turns).withColumn("packets", packets), "queue")
    budget, count = queued.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum(F.col("turns") * F.col("packets")), F.lit(0))).first()
    # Equal stretches of virtual time carry equal numbers of words.
    skipped = F.col("packet") * packet_words
    words = F.least(F.lit(packet_words), F.col("size") - skipped).cast("long")
    finish = (F.col("before") + F.col("turn") * F.col("source_size") + skipped + F.col("words")) / F.col("target")
    document = ["doc_id", "text_hash", "size", "source_size", "target"]
    sent = (
        queued.filter("size > 0")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
        .withColumn("packet", F.explode(F.sequence(F.lit(0), F.col("packets") - 1)))
        .withColumn("words", words)
        .withColumn("finish", finish)
        .withColumn("range", F.floor(F.col("finish") * _ranges(count)))
        .select(*document, "source", "before", "words", "finish", "range")
    )
    line = _running(sent, [], ["finish", "source", "before"], "words", "ahead")
    served = F.greatest(F.lit(0), F.least("words", F.lit(budget) - F.col("ahead")))
    # Words sent before a document tell it from its source's others, equal rows included.
    taken = line.groupBy(*document, "source", "before").agg(F.sum(served).alias("taken"))
    empty = queued.filter("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return taken.select(*document, "taken").union(empty.select(*document, "taken"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The documents that :func:`mixed` takes words of, with all their columns and ``taken``.

    Equal rows all stay if one is taken, with the larger count.  A column of ``docs`` already named taken
    is replaced.
    """
    counts = mixed(docs, **options).groupBy("doc_id", "text_hash").agg(F.max("taken").alias("words")).filter("words > 0")
    same = docs["doc_id"].eqNullSafe(counts["doc_id"]) & (F.xxhash64(docs["text"]) == counts["text_hash"])
    kept = [docs[c] for c in docs.columns if c.lower() != "taken"]
    return docs.join(counts, same).select(*kept, counts["words"].alias("taken"))
