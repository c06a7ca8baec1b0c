"""Jobs that follow vehicles and their scores over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import drift, sessions, vehicle_days
from fleetlens.operators.rollups import daily_summary
from fleetlens.plans.common import clean, daily_counts


def published_vs_final_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vehicle-day's score as the nightly run saw it, beside the score from everything received since."""
    return vehicle_days.published_and_final_scores(clean(spark, sf_dir)).select(
        "VehicleID", "Date", "Records_Published", "Records_Final", "Score_Published", "Score_Final"
    )


def engine_rpm_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vehicle-day's RPM against what the vehicle's earlier days predict at the same speed."""
    return drift.engine_rpm_drift(clean(spark, sf_dir))


def score_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each vehicle's safety score rests on single days."""
    return vehicle_days.leave_one_day_out(daily_counts(spark, sf_dir)).select(
        "VehicleID", "Safety_Score", "days", "Lowest_Score", "Highest_Score", "Std_Error"
    )


def vehicle_day_distance_vs_speed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vehicle-day's estimated kilometres next to its speed and RPM summary."""
    readings = clean(spark, sf_dir)
    return daily_summary(readings).join(sessions.daily_distance(readings), vehicle_days.DAY).select(
        "VehicleID", "Date", "distance_km", "pairs", "Avg_Speed", "Max_Speed", "Avg_RPM", "Max_RPM", "Records"
    )
