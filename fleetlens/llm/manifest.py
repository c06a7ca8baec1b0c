"""Seal a table of documents with Merkle trees, so that any row can be checked against one root digest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ranking import global_row_number
from fleetlens.sources.storage import stored

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE = ["tree", "place"]


def leaf_digest(*values: Column) -> Column:
    """SHA-256 in hex over values written one after another: ``-`` for null, else bytes in UTF-8, colon, value."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its ``path`` of siblings, as :func:`seal` gives it."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(path: Column) -> Column:
    """All siblings' digests on a path, from the leaf to the root and from left to right."""
    return F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"])))


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The levels above ``nodes`` (tree, place, size, digest), each with its nodes' children, until every tree has one node.

    Each level joins its nodes with their siblings, whose places follow from their own; the first of each run
    becomes the parent.  A tree that has come down to one node passes it on unchanged.
    """
    levels, most = [], nodes.agg(F.max("size")).first()[0] or 0
    slot = F.col("place") % fanout
    while most > 1:
        runs = nodes.filter(slot == 0).withColumnRenamed("digest", "digest_0")
        for other in range(1, fanout):
            first = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - other
            siblings = nodes.filter(slot == other).select("tree", first.alias("place"), F.col("digest").alias(f"digest_{other}"))
            runs = runs.join(siblings, _NODE, "left")
        children = F.array_compact(F.array(*[f"digest_{i}" for i in range(fanout)]))
        runs = runs.select("tree", F.floor(F.col("place") / fanout).alias("place"), "size", children.alias("children"))
        parent = F.when(F.col("size") > 1, F.sha2(F.concat_ws("", "children"), 256)).otherwise(F.col("children")[0])
        nodes = stored(runs.select(*_NODE, F.ceil(F.col("size") / fanout).alias("size"), parent.alias("digest"), "children"), "manifest-level")
        levels.append(nodes)
        most = -(-most // fanout)
    return levels


def _with_paths(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Add ``path`` to ``nodes``: each level's siblings before and after a node, then the path of its tree in ``tops``."""
    above = tops.select("tree", F.lit(0).cast("long").alias("place"), "path", F.lit(None).cast("array<string>").alias("children"))
    for level in [*reversed(levels), nodes]:
        top = level is (levels[-1] if levels else nodes)
        slot = (F.col("place") % fanout).cast("int")
        up = above.select("tree", F.col("place").alias("above"), "path", F.col("children").alias("run"))
        joined = level.withColumn("above", F.col("place") if top else F.floor(F.col("place") / fanout)).join(up, ["tree", "above"])
        step = F.struct(
            F.concat_ws("", F.slice("run", F.lit(1), slot)).alias("before"),
            F.concat_ws("", F.slice("run", slot + 2, F.lit(fanout))).alias("after"),
        )
        path = F.col("path") if top else F.when(F.col("size") > 1, F.concat(F.array(step), "path")).otherwise(F.col("path"))
        above = joined.withColumn("path", path).drop("above", "run")
    return above


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place`` (from 0, by ``order`` within a tree) and ``size``, the number of the tree's leaves."""
    ranked = stored(global_row_number(leaves, ["tree", *order], "number"), "manifest-leaves")
    trees = ranked.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    return ranked.join(trees, "tree").withColumn("place", F.col("number") - F.col("first")).drop("number", "first")


def seal(
    docs: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    tree: str = "lang",
    order: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
    fanout: int = 2,
) -> DataFrame:
    """(*keep, leaf, subroot, root, path) for every row of ``docs``.

    ``leaf`` is the digest of the row's ``columns``.  Rows with the same ``tree`` value form a tree of their own, whose
    root is ``subroot``; leaves come by ``order``, and every ``fanout`` nodes on end have one parent.  The subroots, by tree value in
    UTF-8 order, form the tree of ``root``.  ``path`` holds what :func:`folded_root` needs to get from the leaf to the root.

    Null tree values form a tree that comes first, null ``order`` values come first in theirs, and ties are ordered by
    digest.  Repeated rows are leaves each.  Null and empty texts differ.  An empty table gives an empty one.
    Other columns don't matter, whatever their names.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`").cast("string")), F.lit(""))
    leaves = docs.select(
        named.alias("tree"),
        F.col(f"`{order}`").alias("order"),
        leaf_digest(*[F.col(f"`{c}`") for c in columns]).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"),
    )
    # Digests are stored first, so texts are read once although ranking samples its input.
    leaves = stored(_numbered(stored(leaves, "manifest-digests"), ["order", "digest"]), "manifest-places")
    levels = _levels(leaves, fanout)
    subroots = (levels[-1] if levels else leaves).select("tree", "digest")
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest")
    trees = stored(_numbered(trees, ["order"]), "manifest-trees")
    upper = _levels(trees, fanout)
    top = (upper[-1] if upper else trees).select("digest").first()
    empty = F.array().cast("array<struct<before:string,after:string>>")
    roots = trees.select("tree").distinct().withColumn("path", empty)
    tops = stored(_with_paths(trees, upper, roots, fanout).select(F.col("order").alias("tree"), "digest", "path"), "manifest-subroots")
    paths = _with_paths(leaves, levels, tops, fanout)
    found = paths.join(tops.select("tree", F.col("digest").alias("subroot")), "tree")
    return found.select("kept.*", F.col("digest").alias("leaf"), "subroot", F.lit(top[0] if top else None).alias("root"), "path")
