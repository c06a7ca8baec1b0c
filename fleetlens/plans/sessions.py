"""Jobs over each vehicle's reading sequence: episodes, trips and distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.config import COUNT_COLUMNS
from fleetlens.operators import sessions
from fleetlens.operators.motion import flagged_readings
from fleetlens.plans.common import clean, clean_in_pieces


def event_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs of consecutive readings with the same unsafe flag, numbered per vehicle and event."""
    return sessions.event_episodes(flagged_readings(clean_in_pieces(spark, sf_dir))).select(
        "VehicleID", "Event", "episode_no", "start_ts", "end_ts", "readings", "max_speed"
    )


def trip_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips split at gaps longer than ten minutes."""
    return sessions.trip_sessions(clean_in_pieces(spark, sf_dir)).select(
        "VehicleID", "trip_start", "trip_end", "readings", "avg_speed", "max_speed"
    )


def daily_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated kilometres per vehicle and day."""
    return sessions.daily_distance(clean(spark, sf_dir)).select("VehicleID", "Date", "distance_km", "pairs")


def vehicle_day_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vehicle and day: readings, speed, distance, event counts and the day's safety score."""
    return sessions.vehicle_day_report(clean(spark, sf_dir)).select(
        "VehicleID", "Date", "Records", "Avg_Speed", "Max_Speed", "distance_km", *COUNT_COLUMNS, "Safety_Score"
    )
