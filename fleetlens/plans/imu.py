"""Jobs for accelerometer units, which supply their own acceleration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS, DEFAULT_CONFIG, EVENTS
from fleetlens.functions.numeric import nan_to_null
from fleetlens.operators import rollups, scoring
from fleetlens.operators.motion import READING_ORDER, derive_acceleration, flag_events, with_acceleration
from fleetlens.plans.common import clean
from fleetlens.sources.reports import CSV_OPTIONS, read_report, write_report
from fleetlens.sources.storage import job_path


def _supplied(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flag_events(with_acceleration(clean(spark, sf_dir, "imu_readings"), READING_ORDER, DEFAULT_CONFIG))


def supplied_acceleration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accelerometer readings flagged with their supplied acceleration (no window is planned)."""
    return _supplied(spark, sf_dir).select(
        "reading_id", "VehicleID", "timestamp", "gps_speed", "rpm", "acceleration", *EVENTS
    )


def imu_safety_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accelerometer units' daily safety counts and scored vehicle summary, both written as reports."""
    daily = rollups.safety_daily(_supplied(spark, sf_dir))
    root = job_path(spark, "imu_safety_report", sf_dir, "reports")
    write_report(daily, root, "safety_daily")
    stored = read_report(spark, root, "safety_daily")
    scored = scoring.score_safety(rollups.safety_summary(stored), DEFAULT_CONFIG)
    out = scored.select("VehicleID", *COUNT_COLUMNS, "Total_Records", "Records", "Safety_Score")
    path = f"{root}/scored_summary"
    out.orderBy("VehicleID").write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return spark.read.schema(out.schema).options(**CSV_OPTIONS).csv(path)


def accel_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per accelerometer unit: how supplied acceleration agrees with acceleration derived from speed."""
    c = clean(spark, sf_dir, "imu_readings").withColumn("supplied", nan_to_null(F.col("acceleration")))
    derived = derive_acceleration(c.drop("acceleration"), READING_ORDER, DEFAULT_CONFIG)
    both = F.col("supplied").isNotNull() & F.col("acceleration").isNotNull()
    lim = DEFAULT_CONFIG.harsh_accel_mps2
    agree = (F.abs(F.col("supplied")) > lim) == (F.abs(F.col("acceleration")) > lim)
    g = derived.groupBy("VehicleID").agg(
        F.count_if(both).alias("compared"),
        F.avg(F.when(both, F.abs(F.col("supplied") - F.col("acceleration")))).alias("mean_abs_diff"),
        F.avg(F.when(both, agree.cast("double"))).alias("flag_agreement"),
    )
    return g
