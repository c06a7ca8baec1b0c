"""Jobs over the raw gateway CSV lines: column resolution, time parsing, validation,
quarantine and the typed clean readings table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeparse import parse_time_text
from fleetlens.operators import cleaning
from fleetlens.plans.common import load, prepare
from fleetlens.sources.storage import job_path, table_path
from fleetlens.sources.tables import read_readings

log = logging.getLogger(__name__)

CLEAN_CSV_COLUMNS = ("file_name", "line_no", "VehicleID", "timestamp", "Date", "gps_speed", "rpm")
REJECT_COLUMNS = ("file_name", "line_no", "reason", "deviceID", "timeStamp", "gps_speed", "rpm")


def kept_lines(split: DataFrame) -> DataFrame:
    """Kept CSV lines as typed readings keyed by (file_name, line_no)."""
    return cleaning.with_date(split.filter(F.col("reason").isNull())).select(*CLEAN_CSV_COLUMNS)


def rejected_lines(split: DataFrame) -> DataFrame:
    """Dropped CSV lines with their first failing rule and the raw text."""
    return split.filter(F.col("reason").isNotNull()).select(
        "file_name",
        "line_no",
        "reason",
        F.col("raw_deviceID").alias("deviceID"),
        F.col("raw_timeStamp").alias("timeStamp"),
        F.col("raw_gps_speed").alias("gps_speed"),
        F.col("raw_rpm").alias("rpm"),
    )


def ingest_csv_lines(raw: DataFrame, clean_out: str, quarantine_out: str | None = None) -> DataFrame:
    """Validate raw CSV lines, log rows loaded and kept, write the typed clean table
    (and the quarantine of dropped lines), and return the clean table as written.

    Missing vehicle, speed or RPM columns stop the job with an error naming them.
    """
    split = cleaning.split_csv_lines(raw)
    kept_lines(split).write.mode("overwrite").parquet(clean_out)
    if quarantine_out:
        rejected_lines(split).write.mode("overwrite").parquet(quarantine_out)
    written = raw.sparkSession.read.parquet(clean_out)
    # Row counts need no parsing: the raw table and the written table are counted as stored.
    log.info("csv ingest: %d rows loaded, %d rows kept", raw.count(), written.count())
    return written


def csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw CSV lines to the typed clean readings table (written, then read back)."""
    raw = load(spark, sf_dir, "raw_feed")
    out = job_path(spark, "csv_ingest", sf_dir, "clean_readings")
    return ingest_csv_lines(raw, out).select(*CLEAN_CSV_COLUMNS)


def reject_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every dropped CSV line with the first rule it fails, written to a quarantine table."""
    raw = load(spark, sf_dir, "raw_feed")
    out = job_path(spark, "reject_reasons", sf_dir, "quarantine")
    rejected_lines(cleaning.split_csv_lines(raw)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*REJECT_COLUMNS)


def normalize_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw CSV lines with the project's column names, values untouched."""
    raw = cleaning.normalize_columns(load(spark, sf_dir, "raw_feed"))
    return raw.select("file_name", "line_no", "VehicleID", F.col("timeStamp").alias("timestamp_text"), "gps_speed", "rpm")


def parse_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every CSV line's time text parsed by the ordered formats, with its UTC day."""
    raw = load(spark, sf_dir, "raw_feed")
    ts = parse_time_text(F.col("timeStamp"))
    # The raw text gets a name of its own: timeStamp and timestamp could not be stored side by side.
    text = F.col("timeStamp").alias("timestamp_text")
    return raw.select("file_name", "line_no", text, ts.alias("timestamp"), F.to_date(ts).alias("Date"))


def ingest_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows loaded and kept for the typed readings table and the raw CSV lines."""
    typed = cleaning.typed_counts(load(spark, sf_dir, "readings"))
    raw = cleaning.ingest_counts(load(spark, sf_dir, "raw_feed"), None)
    return typed.select(F.lit("readings").alias("source"), "*").unionByName(
        raw.select(F.lit("raw_feed").alias("source"), "*")
    )


def file_ingest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per exported file: lines, kept and rejected, and the device-time span of kept lines."""
    split = cleaning.split_csv_lines(load(spark, sf_dir, "raw_feed"))
    kept = F.col("reason").isNull()
    return split.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept).alias("kept"),
        F.count_if(~kept).alias("rejected"),
        F.min(F.when(kept, F.col("timestamp"))).alias("first_ts"),
        F.max(F.when(kept, F.col("timestamp"))).alias("last_ts"),
    )


def require_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each reading table: the required columns it lacks and whether it has a time column."""
    prepare(spark)
    rows = []
    for name in ("readings", "raw_feed", "imu_readings"):
        df = read_readings(spark, table_path(sf_dir, name))
        rows.append((name, cleaning.missing_columns(df), cleaning.time_column(cleaning.normalize_columns(df)) is not None))
    return spark.createDataFrame(rows, "table_name STRING, missing ARRAY<STRING>, has_time BOOLEAN")
