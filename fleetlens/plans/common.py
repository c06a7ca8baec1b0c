"""Shared steps of the jobs: session settings, table loading and the cleaned/flagged chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.config import DEFAULT_CONFIG, SafetyConfig
from fleetlens.operators.cleaning import clean_typed
from fleetlens.operators.motion import READING_ORDER, flagged_readings
from fleetlens.operators.rollups import safety_daily, safety_summary
from fleetlens.operators.scoring import score_safety
from fleetlens.operators.sequence import cut_crowded
from fleetlens.sources.storage import table_path
from fleetlens.sources.tables import read_readings

READINGS_COLUMNS = ("reading_id", "VehicleID", "timestamp", "gps_speed", "rpm", "received_at")


def prepare(spark: SparkSession) -> None:
    """Dates and time text are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_readings(spark, table_path(sf_dir, name))


def clean(spark: SparkSession, sf_dir: str, name: str = "readings") -> DataFrame:
    """Clean rows of a typed reading table, plus Date."""
    return clean_typed(load(spark, sf_dir, name))


def clean_in_pieces(spark: SparkSession, sf_dir: str, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean readings, measured and cut for jobs that go through each vehicle's history several times."""
    return cut_crowded(clean(spark, sf_dir), ["VehicleID"], cfg.sequence_piece_rows, cfg.sequence_bucket_seconds)


def flagged(spark: SparkSession, sf_dir: str, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean readings with derived acceleration and the five flags."""
    return flagged_readings(clean(spark, sf_dir), READING_ORDER, cfg)


def daily_counts(spark: SparkSession, sf_dir: str, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    return safety_daily(flagged(spark, sf_dir, cfg))


def scored(spark: SparkSession, sf_dir: str, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-vehicle counts, Total_Records, Records and Safety_Score."""
    return score_safety(safety_summary(daily_counts(spark, sf_dir, cfg)), cfg)
