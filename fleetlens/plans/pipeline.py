"""The whole safety batch job: clean, derive acceleration, flag, roll up, score, label
risk, cluster driving patterns, correlate, and write the four reports.

The flagged readings are written once to the shared folder and every later
step reads that table, so the source is scanned once and the sequence window
runs once.  Daily summary and daily safety counts come from one aggregation
(they share the vehicle-day key).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS, DEFAULT_CONFIG, EVENTS, SafetyConfig
from fleetlens.operators import cleaning, clustering, insights, rollups, scoring
from fleetlens.operators.motion import READING_ORDER, flagged_readings
from fleetlens.operators.sequence import BUCKET, cut_crowded, materialize
from fleetlens.sources.reports import read_report, write_report

log = logging.getLogger(__name__)

REPORTS = ("daily_summary", "safety_daily", "safety_summary", "driving_clusters")


@dataclass
class PipelineResult:
    rows_loaded: int
    rows_kept: int
    tables: dict[str, DataFrame]
    correlation: DataFrame


def labelled_summary(safety_daily: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Vehicle counts, score, risk cluster and label, in report column order."""
    scored = scoring.score_safety(rollups.safety_summary(safety_daily), cfg)
    labels = clustering.risk_buckets(scored).select("VehicleID", "Risk_Cluster", "Risk_Label")
    return scored.join(labels, "VehicleID", "left").select(
        "VehicleID", *COUNT_COLUMNS, "Total_Records", "Records", "Safety_Score", "Risk_Cluster", "Risk_Label"
    )


def run_pipeline(
    readings: DataFrame,
    report_root: str,
    cfg: SafetyConfig = DEFAULT_CONFIG,
    order: Sequence[str] = READING_ORDER,
    typed: bool = True,
) -> PipelineResult:
    """Run the batch job over ``readings`` and write the reports under ``report_root``.

    ``typed`` readings are cleaned as stored; otherwise the input is raw text
    (aliases, time formats, number text) and is resolved first.  Missing
    vehicle, speed or RPM columns stop the job.  Reports are replaced on
    rerun.  Empty input gives empty reports with full schemas.
    """
    cleaning.require_columns(readings)
    if typed:
        keep = cleaning.clean_typed(readings)
    else:
        keep = cleaning.with_date(cleaning.typed_readings(readings).filter(cleaning.keep_condition()))

    if "acceleration" not in keep.columns:
        keep = cut_crowded(keep, ["VehicleID"], cfg.sequence_piece_rows, cfg.sequence_bucket_seconds)
    flagged = materialize(flagged_readings(keep, order, cfg).drop(BUCKET))
    # Row counts of the stored source and of the written flagged table need no extra filtered pass.
    counts = {"loaded": readings.count(), "kept": flagged.count()}
    log.info("pipeline: %d rows loaded, %d rows kept", counts["loaded"], counts["kept"])

    per_day = materialize(
        flagged.groupBy("VehicleID", "Date").agg(
            F.avg("gps_speed").alias("Avg_Speed"),
            F.max("gps_speed").alias("Max_Speed"),
            F.avg("rpm").alias("Avg_RPM"),
            F.max("rpm").alias("Max_RPM"),
            *[F.sum(e).cast("bigint").alias(c) for e, c in zip(EVENTS, COUNT_COLUMNS)],
            F.count(F.lit(1)).alias("Records"),
        )
    )
    daily = per_day.select("VehicleID", "Date", "Avg_Speed", "Max_Speed", "Avg_RPM", "Max_RPM", "Records")
    safety_daily = per_day.select("VehicleID", "Date", *COUNT_COLUMNS, "Records")
    summary = labelled_summary(safety_daily, cfg)
    model = clustering.driving_model(flagged, cfg)
    clusters = clustering.driving_clusters(flagged, model)

    tables = {"daily_summary": daily, "safety_daily": safety_daily, "safety_summary": summary, "driving_clusters": clusters}
    for name in REPORTS:
        write_report(tables[name], report_root, name)
    spark = readings.sparkSession
    written = {name: read_report(spark, report_root, name, check=False) for name in REPORTS}
    correlation = insights.correlation_matrix(flagged)
    return PipelineResult(int(counts["loaded"]), int(counts["kept"]), written, correlation)
