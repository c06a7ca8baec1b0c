"""Dashboard and monitoring jobs over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import insights, rollups
from fleetlens.plans.common import clean, load


def list_vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct vehicles with clean readings."""
    return insights.list_vehicles(clean(spark, sf_dir))


def speed_trend(spark: SparkSession, sf_dir: str, vehicle: str | None = None) -> DataFrame:
    """One vehicle's daily mean and max speed (default: the smallest id)."""
    return insights.speed_trend(rollups.daily_summary(clean(spark, sf_dir)), vehicle)


def leading_speed_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily mean and max speed of the first three vehicles by id."""
    return insights.leading_speed_trends(rollups.daily_summary(clean(spark, sf_dir)), 3)


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Speed-RPM Pearson matrix over all clean readings, long form."""
    return insights.correlation_matrix(clean(spark, sf_dir))


def correlation_by_vehicle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Speed-RPM Pearson correlation per vehicle."""
    return insights.correlation_by_vehicle(clean(spark, sf_dir))


def speed_rpm_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings per 10 km/h x 500 rpm cell."""
    return insights.speed_rpm_histogram(clean(spark, sf_dir))


def approx_speed_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 speed per vehicle."""
    return insights.approx_speed_percentiles(clean(spark, sf_dir))


def approx_daily_active_vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct active vehicles per day."""
    return insights.approx_daily_active_vehicles(clean(spark, sf_dir))


def timestamp_ties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(vehicle, timestamp) pairs shared by several clean readings."""
    return insights.timestamp_ties(clean(spark, sf_dir))


def late_arrival_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival day: rows, late rows, untimed rows and the largest delay."""
    return insights.late_arrival_counts(load(spark, sf_dir, "readings"))


def approx_arrival_delay_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival day: approximate median and p99 ingest delay."""
    return insights.approx_arrival_delay_percentiles(load(spark, sf_dir, "readings"))


def dedupe_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per message id, from its first arrival."""
    raw = load(spark, sf_dir, "readings")
    return insights.dedupe_readings(raw).select("reading_id", "VehicleID", "timestamp", "gps_speed", "rpm", "received_at")
