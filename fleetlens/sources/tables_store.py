"""Keyed tables kept in the shared folder and updated in place, batch by batch.

Spark's built-in file formats have no MERGE, so an upsert rewrites only the
partitions it touches (dynamic partition overwrite).  Each partition row
carries the batch that produced it, which makes reapplying a batch a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlens.sources.storage import stored

_PARTS_PER_DATE = 4


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table, or an empty one with ``schema`` before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        # Any other fault must not pass for an empty table, or the next write would replace what is stored.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def upsert_partitions(
    spark: SparkSession, path: str, updates: DataFrame, key: Sequence[str], partition: str
) -> None:
    """Replace the rows of ``key`` present in ``updates``; only partitions the updates touch are read and rewritten.

    A key's rows must all belong to one partition.  Old and new rows meet in one shuffle, so neither passes through
    the driver, as a broadcast of the keys would.
    """
    updates = stored(updates, "updates")
    touched = [r[0] for r in updates.select(partition).distinct().collect()]
    current = read_or_empty(spark, path, updates.schema).filter(F.col(partition).isin(touched))
    both = current.withColumn("_new", F.lit(False)).unionByName(updates.withColumn("_new", F.lit(True)))
    # Each date goes to several tasks, so a large fleet's day is not one task's work.
    dealt = both.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(_PARTS_PER_DATE))).repartition(partition, "_part")
    replaced = F.max("_new").over(Window.partitionBy(partition, "_part", *(k for k in key if k != partition)))
    merged = dealt.withColumn("_replaced", replaced).filter(F.col("_new") == F.col("_replaced"))
    # Dynamic overwrite stages new files and swaps partitions at commit, so the
    # old rows can be read by the same job that replaces them.
    replace_batch(merged.drop("_new", "_part", "_replaced"), path, [partition])


def replace_batch(rows: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Write ``rows`` in place of what their ``partitions`` held; a batch with partitions of its own can so be repeated."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


class BatchLog:
    """How many rows of each batch have been applied: a small append-only table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def applied(self) -> dict[str, int]:
        rows = read_or_empty(self.spark, self.path, "batch STRING, rows BIGINT").groupBy("batch").agg(F.max("rows").alias("rows"))
        return {r["batch"]: r["rows"] for r in rows.collect()}

    def record(self, batch: str, rows: int) -> None:
        self.spark.createDataFrame([(batch, rows)], "batch STRING, rows BIGINT").write.mode("append").parquet(self.path)
