"""Jobs over the typed readings table: cleaning, acceleration, flags, rollups and scores.

Each function takes a session and the folder that holds the tables, and
returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.config import COUNT_COLUMNS, DEFAULT_CONFIG, EVENTS
from fleetlens.operators import rollups, scoring
from fleetlens.operators.motion import READING_ORDER, derive_acceleration, with_previous_reading
from fleetlens.plans.common import clean, daily_counts, flagged, scored
from fleetlens.sources.reports import read_report, write_report
from fleetlens.sources.storage import job_path

FLAG_OUT = ("reading_id", "VehicleID", "timestamp", "Date", "gps_speed", "rpm", "acceleration", *EVENTS)


def clean_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings with a vehicle, time, speed and RPM and a non-negative speed, plus their UTC day."""
    return clean(spark, sf_dir).select("reading_id", "VehicleID", "timestamp", "Date", "gps_speed", "rpm", "received_at")


def previous_reading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each clean reading with the same vehicle's previous reading time and speed (m/s)."""
    x = with_previous_reading(clean(spark, sf_dir), READING_ORDER, DEFAULT_CONFIG)
    return x.select("reading_id", "VehicleID", "timestamp", "speed_mps", "prev_speed_mps", "prev_timestamp")


def derive_acceleration_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each clean reading's acceleration from the speed change since the previous reading."""
    x = derive_acceleration(clean(spark, sf_dir), READING_ORDER, DEFAULT_CONFIG)
    return x.select("reading_id", "VehicleID", "timestamp", "gps_speed", "rpm", "acceleration")


def flag_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each clean reading with acceleration and its five unsafe-driving flags."""
    return flagged(spark, sf_dir).select(*FLAG_OUT)


def daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vehicle and day: mean and max speed and RPM, and reading count; written as a report."""
    root = job_path(spark, "daily_summary", sf_dir, "reports")
    write_report(rollups.daily_summary(clean(spark, sf_dir)), root, "daily_summary")
    return read_report(spark, root, "daily_summary")


def safety_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vehicle and day: count of readings with each unsafe flag, and all readings; written as a report."""
    root = job_path(spark, "safety_daily", sf_dir, "reports")
    write_report(daily_counts(spark, sf_dir), root, "safety_daily")
    return read_report(spark, root, "safety_daily")


def safety_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vehicle: flag counts and Total_Records."""
    return rollups.safety_summary(daily_counts(spark, sf_dir))


def score_safety(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vehicle: counts, records and the 0-100 safety score."""
    return scored(spark, sf_dir).select(
        "VehicleID", *COUNT_COLUMNS, "Total_Records", "Records", "Safety_Score"
    )


def top_risky(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vehicles with the lowest safety scores, ranked."""
    return scoring.top_risky(scored(spark, sf_dir), 10)


def safety_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All vehicles from worst to best score."""
    return scoring.safety_ranking(scored(spark, sf_dir))


def score_percentile_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vehicle's score as a percentile rank within the fleet."""
    return scoring.score_percentile_rank(scored(spark, sf_dir))


def penalty_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Points each event type takes off each vehicle's score."""
    return scoring.penalty_breakdown(scored(spark, sf_dir))


def daily_safety_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Safety score per vehicle-day."""
    return scoring.score_records(daily_counts(spark, sf_dir))


def weekly_safety_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Safety counts and score per vehicle and ISO week."""
    return scoring.score_records(rollups.weekly_counts(flagged(spark, sf_dir)))


def daily_worst_vehicle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, the vehicle with the lowest daily score."""
    return scoring.daily_worst_vehicle(scoring.score_records(daily_counts(spark, sf_dir)))


def events_over_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fleet totals of overspeed and harsh events per day."""
    return rollups.events_over_time(daily_counts(spark, sf_dir)).orderBy("Date")


def fleet_daily_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day: active vehicles, readings, mean speed and each flag's share."""
    return rollups.fleet_daily_kpis(flagged(spark, sf_dir))


def vehicle_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vehicle: first and last reading, active days and readings."""
    return rollups.vehicle_activity(clean(spark, sf_dir))


def hourly_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vehicle and clock hour: readings and overspeed/idle/high-RPM counts."""
    return rollups.hourly_event_counts(clean(spark, sf_dir))


def sliding_overspeed_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overspeed share per vehicle in 1-hour windows sliding by 15 minutes."""
    return rollups.sliding_overspeed_share(clean(spark, sf_dir))


def event_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vehicle summary's five counts in long form."""
    from fleetlens.operators.insights import event_comparison as long_form

    return long_form(rollups.safety_summary(daily_counts(spark, sf_dir)))


def fleet_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vehicles, vehicle-day rows and the mean safety score of the fleet."""
    from fleetlens.operators.insights import fleet_overview as overview

    return overview(daily_counts(spark, sf_dir))
