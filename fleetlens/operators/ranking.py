"""Distributed consecutive row numbers over a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.sequence import materialize

_PID = "_rank_pid"


def global_row_number(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... in ``order`` without moving every row to one task.

    The frame is range-partitioned on the order (so a hot value is split on the
    following columns), each partition is numbered locally, and the offsets
    come from per-partition counts: a table with one row per partition.  The
    partition id is materialized as a written table so both uses see the
    same assignment.
    """
    order = list(order)
    nparts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = (
        df.repartitionByRange(nparts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
    )
    parted = materialize(parted)
    counts = parted.groupBy(_PID).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    local = Window.partitionBy(_PID).orderBy(*order)
    numbered = parted.withColumn("_local", F.row_number().over(local))
    x = numbered.join(F.broadcast(offsets), _PID)
    return x.withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint")).drop(_PID, "_local", "_off")
