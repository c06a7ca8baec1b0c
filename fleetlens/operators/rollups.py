"""Daily and per-vehicle rollups of clean and flagged readings.

Every rollup is a ``groupBy`` whose partial aggregation runs before the
shuffle, so a hot vehicle contributes one row per map task, not its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS, DEFAULT_CONFIG, EVENTS, SafetyConfig


def daily_summary(clean: DataFrame) -> DataFrame:
    """Per vehicle and day: mean and max of speed and RPM (per reading), and the reading count."""
    return clean.groupBy("VehicleID", "Date").agg(
        F.avg("gps_speed").alias("Avg_Speed"),
        F.max("gps_speed").alias("Max_Speed"),
        F.avg("rpm").alias("Avg_RPM"),
        F.max("rpm").alias("Max_RPM"),
        F.count(F.lit(1)).alias("Records"),
    )


def event_counts(flagged: DataFrame, *keys: str) -> DataFrame:
    """Per key: the sum of each flag (readings, not episodes) and the reading count."""
    return flagged.groupBy(*keys).agg(
        *[F.sum(e).cast("bigint").alias(c) for e, c in zip(EVENTS, COUNT_COLUMNS)],
        F.count(F.lit(1)).alias("Records"),
    )


def safety_daily(flagged: DataFrame) -> DataFrame:
    """Per vehicle and day: flag counts and records.  An event belongs to the later reading's day."""
    return event_counts(flagged, "VehicleID", "Date")


def safety_summary(daily: DataFrame) -> DataFrame:
    """Roll the daily counts up to the vehicle; ``Total_Records`` sums the daily ``Records``."""
    return daily.groupBy("VehicleID").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.sum("Records").cast("bigint").alias("Total_Records"),
    )


def weekly_counts(flagged: DataFrame) -> DataFrame:
    """Per vehicle and ISO week (starting Monday): flag counts and records."""
    week = F.date_trunc("week", F.col("Date").cast("timestamp")).cast("date")
    return event_counts(flagged.withColumn("week_start", week), "VehicleID", "week_start")


def events_over_time(daily: DataFrame) -> DataFrame:
    """Fleet totals per day of overspeed, harsh acceleration and harsh braking."""
    keep = ("OverSpeed_Count", "Harsh_Accel_Count", "Harsh_Brake_Count")
    return daily.groupBy("Date").agg(*[F.sum(c).cast("bigint").alias(c) for c in keep])


def fleet_daily_kpis(flagged: DataFrame) -> DataFrame:
    """Per day: active vehicles, readings, mean speed and the share of readings with each flag."""
    names = ("overspeed_share", "idle_share", "high_rpm_share", "harsh_accel_share", "harsh_brake_share")
    agg = flagged.groupBy("Date").agg(
        F.count_distinct("VehicleID").alias("active_vehicles"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("gps_speed").alias("avg_speed"),
        *[F.sum(e).alias(f"_{e}") for e in EVENTS],
    )
    return agg.select(
        "Date",
        "active_vehicles",
        "readings",
        "avg_speed",
        *[(F.col(f"_{e}") / F.col("readings")).alias(n) for e, n in zip(EVENTS, names)],
    )


def vehicle_activity(clean: DataFrame) -> DataFrame:
    """Per vehicle: first and last reading time, active days, readings and readings per day."""
    agg = clean.groupBy("VehicleID").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("Date").alias("active_days"),
        F.count(F.lit(1)).alias("readings"),
    )
    return agg.withColumn("avg_per_day", F.col("readings") / F.col("active_days"))


def hourly_event_counts(clean: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vehicle and UTC clock hour (tumbling window): readings, overspeed, idle and high-RPM counts.

    Works on batch and streaming frames alike.
    """
    g = clean.groupBy("VehicleID", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("gps_speed") > cfg.overspeed_kmh).alias("overspeed"),
        F.count_if(F.col("gps_speed") < cfg.idle_kmh).alias("idle"),
        F.count_if(F.col("rpm") > cfg.high_rpm).alias("high_rpm"),
    )
    return g.select("VehicleID", F.col("w.start").alias("window_start"), "readings", "overspeed", "idle", "high_rpm")


def sliding_overspeed_share(clean: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each vehicle's readings above the speed limit in 1-hour windows sliding every 15 minutes."""
    g = clean.groupBy("VehicleID", F.window("timestamp", "1 hour", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("gps_speed") > cfg.overspeed_kmh).alias("overspeed"),
    )
    return g.select(
        "VehicleID",
        F.col("w.start").alias("window_start"),
        "readings",
        "overspeed",
        (F.col("overspeed") / F.col("readings")).alias("share"),
    )
