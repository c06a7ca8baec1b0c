"""Streaming versions of the daily summary, safety scores, deduplication and CSV ingest.

Each job reads files landing in a folder as a stream, keeps its progress in
a checkpoint folder, and writes through ``foreachBatch`` upserts that are
idempotent per micro-batch, so a stop and restart neither loses nor double
counts anything.  ``trigger(availableNow=True)`` processes what has landed
and stops, which is how a scheduled run uses them; a long-running service
would use a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS, DEFAULT_CONFIG, SafetyConfig
from fleetlens.operators.cleaning import clean_typed, split_csv_lines
from fleetlens.operators.insights import dedupe_by_first_arrival
from fleetlens.operators.rollups import hourly_event_counts, safety_summary
from fleetlens.operators.scoring import score_safety
from fleetlens.plans.ingest import kept_lines
from fleetlens.schemas import RAW_FEED_DDL, READINGS_DDL
from fleetlens.sources.day_store import DayStore
from fleetlens.sources.storage import stored
from fleetlens.sources.tables_store import read_or_empty, replace_batch, upsert_partitions


def readings_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Reading files as they land (oldest first), ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(READINGS_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_daily_summary(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Daily summary kept by a stateful streaming aggregation; each micro-batch's updated
    vehicle-days are upserted into ``table`` (partitioned by Date).  No watermark: late
    readings of any age still update their day, so state holds one row per vehicle-day."""
    agg = clean_typed(readings_stream(spark, landing, files_per_batch)).groupBy("VehicleID", "Date").agg(
        F.avg("gps_speed").alias("Avg_Speed"),
        F.max("gps_speed").alias("Max_Speed"),
        F.avg("rpm").alias("Avg_RPM"),
        F.max("rpm").alias("Max_RPM"),
        F.count(F.lit(1)).alias("Records"),
    )

    def upsert(batch: DataFrame, _epoch: int) -> None:
        upsert_partitions(batch.sparkSession, table, batch, ["VehicleID", "Date"], "Date")

    _run(agg.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return spark.read.parquet(table).select("VehicleID", "Date", "Avg_Speed", "Max_Speed", "Avg_RPM", "Max_RPM", "Records")


def stream_hourly_event_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Per vehicle and UTC clock hour (tumbling windows): readings and overspeed, idle and
    high-RPM counts.  Late readings update their hour; each micro-batch's updated windows are
    upserted into ``table``, partitioned by the window's day."""
    agg = hourly_event_counts(clean_typed(readings_stream(spark, landing, files_per_batch)))

    def upsert(batch: DataFrame, _epoch: int) -> None:
        rows = batch.withColumn("day", F.to_date("window_start"))
        upsert_partitions(batch.sparkSession, table, rows, ["VehicleID", "window_start"], "day")

    _run(agg.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return spark.read.parquet(table).select("VehicleID", "window_start", "readings", "overspeed", "idle", "high_rpm")


def stream_dedupe(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep each message id once, with its earliest-arriving copy, whatever the order in which files land.

    A micro-batch writes the ids it brings under its own partition, so a replayed batch rewrites exactly what it
    wrote before.  Only ids and arrival times of earlier output are read to find known ids.  Where a copy turns out
    to have arrived earlier than the one kept, it takes that one's place, and only the partitions with such ids are
    written anew.
    """
    cols = ("reading_id", "VehicleID", "timestamp", "gps_speed", "rpm", "received_at")

    def emit(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        first = dedupe_by_first_arrival(batch.select(*cols), "reading_id", "received_at").select(*cols)
        kept = read_or_empty(s, table, first.schema.add("epoch", "long")).filter(F.col("epoch") < epoch)
        known = kept.select("reading_id", F.col("received_at").alias("known_at"), "epoch")
        # One lookup, in the shuffle that found the first copies, tells new ids (no epoch) from known ones.
        met = stored(first.join(known, "reading_id", "left"), "first-copies")
        earlier = met.filter("received_at < known_at").drop("known_at")
        epochs = [r["epoch"] for r in earlier.select("epoch").distinct().collect()]
        if epochs:
            others = kept.filter(F.col("epoch").isin(epochs)).join(earlier.select("reading_id"), "reading_id", "left_anti")
            replace_batch(stored(others.unionByName(earlier), "mended-copies"), table, ["epoch"])
        new = met.filter("epoch IS NULL").select(*cols, F.lit(epoch).cast("long").alias("epoch"))
        replace_batch(new, table, ["epoch"])

    _run(readings_stream(spark, landing, files_per_batch).writeStream.foreachBatch(emit), checkpoint)
    return spark.read.parquet(table).select(*cols)


def stream_safety_scores(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    cfg: SafetyConfig = DEFAULT_CONFIG,
    files_per_batch: int = 1,
) -> DataFrame:
    """Vehicle safety scores kept current as readings stream in.

    Each micro-batch adds its readings to a store split by day and recounts only the vehicle-days it touches and the
    day after each, whose first acceleration may have changed.  Vehicles in the batch are then scored from their
    daily counts.  A replayed batch replaces what it wrote before.
    """
    scores_path = f"{root}/scores"

    def rescore(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        store = DayStore(s, f"{root}/days", cfg)
        days = store.add(batch, str(epoch))
        store.update_safety_daily(days)
        counts = store.safety_daily().join(days.select("VehicleID").distinct().hint("shuffle_hash"), "VehicleID", "left_semi")
        rows = score_safety(safety_summary(counts), cfg).select("VehicleID", *COUNT_COLUMNS, "Total_Records", "Records", "Safety_Score")
        upsert_partitions(s, scores_path, rows.withColumn("part", F.abs(F.hash("VehicleID")) % F.lit(64)), ["VehicleID"], "part")

    _run(readings_stream(spark, landing, files_per_batch).writeStream.foreachBatch(rescore), checkpoint)
    return spark.read.parquet(scores_path).select(
        "VehicleID", *COUNT_COLUMNS, "Total_Records", "Records", "Safety_Score"
    )


def stream_csv_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Ingest exported CSV files as they land (declared all-text schema), appending kept lines
    to ``table``.  The file sink and its checkpoint record which files are done, so a restart
    neither skips nor repeats a line."""
    raw = (
        spark.readStream.schema(RAW_FEED_DDL)
        .option("header", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(landing)
    )
    kept = kept_lines(split_csv_lines(raw))
    _run(kept.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.parquet(table)
