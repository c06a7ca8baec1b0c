"""One safety report for the vehicles of all three reading feeds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS, DEFAULT_CONFIG, SafetyConfig
from fleetlens.operators import cleaning
from fleetlens.operators.motion import READING_ORDER, flagged_readings
from fleetlens.operators.rollups import event_counts
from fleetlens.plans.common import load
from fleetlens.plans.ingest import kept_lines
from fleetlens.plans.pipeline import labelled_summary
from fleetlens.sources.reports import read_report, write_report
from fleetlens.sources.storage import job_path, stored

log = logging.getLogger(__name__)

# The order of one vehicle's lines from the gateway exports.
LINE_ORDER = ("timestamp", "file_name", "line_no")


def one_identity(readings: DataFrame) -> DataFrame:
    """Vehicle ids in upper case without outer spaces, so spellings of one id meet; readings without an id go."""
    return readings.withColumn("VehicleID", F.upper(F.trim("VehicleID"))).filter("VehicleID != ''")


def whole_fleet_report(
    readings: DataFrame, raw_feed: DataFrame, imu_readings: DataFrame, report_root: str, cfg: SafetyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score and label all vehicles of the three feeds on one scale; returns the written vehicle summary.

    Feeds keep their own cleaning, and acceleration follows readings of the same feed only, since feeds of one
    vehicle would interleave.  Rows loaded and kept are logged for each feed, and the daily counts and the labelled
    summary of the whole fleet are written as reports, replacing earlier ones.
    """
    feeds = {
        "readings": (readings, cleaning.clean_typed(readings), READING_ORDER),
        "raw_feed": (raw_feed, kept_lines(cleaning.split_csv_lines(raw_feed)), LINE_ORDER),
        "imu_readings": (imu_readings, cleaning.clean_typed(imu_readings), READING_ORDER),
    }
    counts = None
    for name, (_, kept, order) in feeds.items():
        daily = event_counts(flagged_readings(one_identity(kept), order, cfg), "VehicleID", "Date").withColumn("feed", F.lit(name))
        counts = daily if counts is None else counts.unionByName(daily)
    counts = stored(counts, "fleet-days")
    kept_rows = {r["feed"]: r["kept"] for r in counts.groupBy("feed").agg(F.sum("Records").alias("kept")).collect()}
    for name, (loaded, _, _) in feeds.items():
        log.info("%s: %d rows loaded, %d rows kept", name, loaded.count(), kept_rows.get(name, 0))
    daily = counts.groupBy("VehicleID", "Date").agg(*[F.sum(c).alias(c) for c in (*COUNT_COLUMNS, "Records")])
    write_report(daily, report_root, "safety_daily")
    write_report(labelled_summary(daily, cfg), report_root, "safety_summary")
    return read_report(readings.sparkSession, report_root, "safety_summary", check=False)


def whole_fleet_safety_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Safety counts, scores and risk labels of every vehicle in any of the three feeds."""
    tables = [load(spark, sf_dir, name) for name in ("readings", "raw_feed", "imu_readings")]
    return whole_fleet_report(*tables, job_path(spark, "whole_fleet_safety_report", sf_dir, "reports"))
