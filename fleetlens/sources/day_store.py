"""Clean readings and safety counts kept by day, so that new readings cost only the days they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import COUNT_COLUMNS, DEFAULT_CONFIG, SafetyConfig
from fleetlens.operators.cleaning import clean_typed
from fleetlens.operators.motion import READING_ORDER
from fleetlens.operators.rollups import daily_summary
from fleetlens.operators.vehicle_days import DAY, day_pieces, joined_days, last_of_day_before
from fleetlens.sources.storage import stored
from fleetlens.sources.tables_store import read_or_empty, replace_batch, upsert_partitions

_READINGS = "reading_id BIGINT, VehicleID STRING, timestamp TIMESTAMP, gps_speed DOUBLE, rpm DOUBLE, Date DATE, batch STRING"
_DAILY = "VehicleID STRING, Avg_Speed DOUBLE, Max_Speed DOUBLE, Avg_RPM DOUBLE, Max_RPM DOUBLE, Records BIGINT, Date DATE"
_SAFETY = f"VehicleID STRING, {', '.join(f'{c} BIGINT' for c in COUNT_COLUMNS)}, Records BIGINT, Date DATE"


class DayStore:
    """Tables under ``root``, each split by the day of the readings.

    Every step replaces whole vehicle-days or a batch's own files, so a batch can be applied again after a stop.
    Lists of vehicle-days grow with the fleet, so joins with them are told to shuffle and not to broadcast.
    """

    def __init__(self, spark: SparkSession, root: str, cfg: SafetyConfig = DEFAULT_CONFIG):
        self.spark, self.root, self.cfg = spark, root, cfg

    def add(self, batch: DataFrame, name: str) -> DataFrame:
        """Keep the clean readings of a batch; returns its (VehicleID, Date) pairs."""
        rows = clean_typed(batch).select("VehicleID", *READING_ORDER, "Date", F.lit(name).alias("batch"))
        replace_batch(rows, f"{self.root}/readings", ["Date", "batch"])
        return stored(rows.select(*DAY).distinct(), "touched-days")

    def readings(self, days: DataFrame) -> DataFrame:
        """All readings kept for these vehicle-days; only the files of their dates are read."""
        dates = [r["Date"] for r in days.select("Date").distinct().collect()]
        kept = read_or_empty(self.spark, f"{self.root}/readings", _READINGS).filter(F.col("Date").isin(dates))
        return kept.drop("batch").join(days.hint("shuffle_hash"), DAY, "left_semi")

    def update_daily_summary(self, days: DataFrame) -> None:
        """Bring the daily summary of these vehicle-days up to date."""
        upsert_partitions(self.spark, f"{self.root}/daily_summary", daily_summary(self.readings(days)), DAY, "Date")

    def update_safety_daily(self, days: DataFrame) -> None:
        """Bring the safety counts of these vehicle-days, and of each vehicle's next day, up to date.

        The readings of other days aren't needed: the last one of each day is kept beside its counts.
        """
        pieces = f"{self.root}/day_pieces"
        upsert_partitions(self.spark, pieces, day_pieces(self.readings(days), self.cfg), DAY, "Date")
        touched = days.groupBy("VehicleID").agg(F.collect_set("Date").alias("dates")).hint("shuffle_hash")
        history = self.spark.read.parquet(pieces).join(touched, "VehicleID").withColumn("touched", F.array_contains("dates", F.col("Date")))
        after = F.lag("touched", 1, False).over(Window.partitionBy("VehicleID").orderBy("Date"))
        changed = history.withColumns({"before": last_of_day_before(), "changed": F.col("touched") | after}).filter("changed")
        upsert_partitions(self.spark, f"{self.root}/safety_daily", joined_days(changed, F.col("before"), self.cfg), DAY, "Date")

    def daily_summary(self) -> DataFrame:
        table = read_or_empty(self.spark, f"{self.root}/daily_summary", _DAILY)
        return table.select(*DAY, "Avg_Speed", "Max_Speed", "Avg_RPM", "Max_RPM", "Records")

    def safety_daily(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/safety_daily", _SAFETY).select(*DAY, *COUNT_COLUMNS, "Records")
