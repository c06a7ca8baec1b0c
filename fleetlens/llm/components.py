"""Connected components of a large graph, without collecting links or labels to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); component is its smallest node.

    Each pass takes the smallest label among a node's neighbours, then follows that label to its own
    label, so chains shrink by halves.  Links may repeat; those of a node to itself add the node alone.
    An empty table gives an empty table.

    Stored labels take little room as files but much more as rows, so Spark would take large tables for small ones and
    gather them in the driver for a broadcast.  The hints keep each join a shuffle.
    """
    a, b = F.col("a"), F.col("b")
    both = stored(links.select(a, b).union(links.select(b, a)).filter(a.isNotNull() & b.isNotNull()).distinct(), "links")
    labels = stored(both.groupBy(a.alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.hint("merge"), F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near.hint("merge"), "node").select("node", "component", F.least("component", "near").alias("low"))
        onward = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        step = stored(
            lower.join(onward.hint("merge"), "low").select("node", F.col("next").alias("new"), "component"), "labels"
        )
        moved = step.filter(F.col("new") != F.col("component")).limit(1).count()
        labels = step.select("node", F.col("new").alias("component"))
        if not moved:
            return labels
