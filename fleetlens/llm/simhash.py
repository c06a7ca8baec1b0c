"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

All tables here grow with the documents, and as files they look much smaller to Spark than their rows are.  Joins
are therefore told to shuffle ("merge"), so that no table passes through the driver for a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.sources.storage import stored

_BITS = 64
_BLOCK = 200_000
# Variant groups up to this size are compared pair by pair; larger ones are linked through shared neighbours.
_PAIRED = 32


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text, as an unsigned number.

    Words are runs of non-space characters with A-Z lower-cased.  Each bit is the majority over the
    XXH64 hashes of all word shingles, repeats included; fewer words than a shingle hash as one, and
    a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(_BITS, np.int64)
    for at in range(0, n, _BLOCK):
        hashes = [digest(line[s:e], seed) for s, e in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """:func:`fingerprint` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def _variants(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint under its deletion variants (hole, rest): one segment with one bit left out.

    With max_distance // 2 + 1 segments, two fingerprints that close have a segment in which they differ
    by at most one bit, so they share at least one variant.
    """
    width = _BITS // (max_distance // 2 + 1)
    mask = (1 << width) - 1 if width < _BITS else -1
    holes = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(_BITS - 1))).alias("hole"))
    segment = f"shiftrightunsigned(fingerprint, hole - hole % {width}) & {mask}L"
    return holes.select("fingerprint", "hole", F.expr(f"{segment} & ~shiftleft(1L, hole % {width})").alias("rest"))


def close_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_distance`` bits apart (1 or 2).

    ``prints`` holds distinct values in ``fingerprint``.  Groups that share a variant are joined and
    verified pair by pair.  A variant shared by many fingerprints would give a quadratic number of pairs,
    so those fingerprints meet at the values one bit away instead: two are within two bits exactly when
    they have such a value (or one of themselves) in common, and at most 65 can share one.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    # Each fingerprint has 64 variants, and may have 65 values around it below.  Spark plans joins by the size of the
    # table before such a step and would send all of them to the driver for a broadcast, so windows count them.
    alike = F.count("*").over(Window.partitionBy("hole", "rest"))
    shared = stored(_variants(prints, max_distance).withColumn("size", alike).filter("size > 1"), "variants")
    few = shared.filter(F.col("size") <= _PAIRED)
    pairs = (
        few.select("hole", "rest", F.col("fingerprint").alias("a"))
        .join(few.select("hole", "rest", F.col("fingerprint").alias("b")).hint("merge"), ["hole", "rest"])
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b")
    )
    many = shared.filter(F.col("size") > _PAIRED).select("fingerprint").distinct()
    flips = F.expr(f"concat(array(0L), transform(sequence(0, {_BITS - 1}), i -> shiftleft(1L, i)))")
    around = many.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")
    )
    smallest = F.min("fingerprint").over(Window.partitionBy("middle"))
    met = around.select(smallest.alias("a"), F.col("fingerprint").alias("b")).filter("a < b")
    return pairs.union(met)


def _groups(hashed: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """(fingerprint, component, first) per distinct fingerprint; first is the smallest value in its component."""
    prints = stored(hashed.groupBy("fingerprint").agg(F.min(first).alias("own")), "prints")
    parts = connected_components(close_links(prints.select("fingerprint"), max_distance))
    linked = prints.join(parts.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    firsts = linked.groupBy("component").agg(F.min("own").alias("first"))
    return linked.join(firsts.hint("merge"), "component").select("fingerprint", "component", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and component_id is
    the smallest doc_id that links reach, the document's own included.  Null and empty texts have
    fingerprint 0 and are linked like any other; null ids are kept but never name a component.  Repeated
    rows come back as often as they came.  ``fingerprint`` is a signed long.
    """
    hashed = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "hashed")
    groups = _groups(hashed, F.col("doc_id"), max_distance)
    return hashed.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest doc_id.

    All columns are kept as they are.  Ties in doc_id go to the text with the smallest hash, and of exact
    copies of that row one stays.  A document without an id stays only if none in its group has one.
    """
    text_hash = F.xxhash64("text")
    hashed = stored(
        docs.select(
            "doc_id", text_hash.alias("text_hash"), fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")
        ),
        "hashed",
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    stay = _groups(hashed, order, max_distance).select("first.doc_id", "first.text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(stay["doc_id"]) & (F.xxhash64(docs["text"]) == stay["text_hash"])
    return docs.join(stay.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "text"])
