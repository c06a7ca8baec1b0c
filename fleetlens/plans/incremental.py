"""Keeping the daily tables current as readings arrive in batches by arrival day.

Each batch is one UTC day of ``received_at``.  A log records how many readings of each day have been applied, so a
rerun after a stop skips what is done, and a day that has grown since is applied again.  A batch reads its own rows and
the stored readings of the days it touches, never everything received so far.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.common import load
from fleetlens.sources.day_store import DayStore
from fleetlens.sources.storage import job_path
from fleetlens.sources.tables_store import BatchLog

# Version of the stored state's layout; a new layout starts from empty state
# instead of misreading the old one.
STATE_LAYOUT = "layout-4"


def arrival_batches(readings: DataFrame) -> dict[str, int]:
    """Readings per UTC arrival day, oldest day first (one small aggregate to the driver)."""
    days = readings.groupBy(F.to_date("received_at").alias("d")).count().orderBy("d").collect()
    return {r["d"].isoformat(): r["count"] for r in days if r["d"] is not None}


def _batch(readings: DataFrame, day: str) -> DataFrame:
    """One arrival day; a range of times lets the scan skip files and row groups of other days."""
    after = (datetime.date.fromisoformat(day) + datetime.timedelta(days=1)).isoformat()
    start, end = (F.lit(d).cast("timestamp") for d in (day, after))
    return readings.filter((F.col("received_at") >= start) & (F.col("received_at") < end))


def _apply_batches(readings: DataFrame, store: DayStore, update: Callable[[DataFrame], None]) -> None:
    """Add each arrival day with readings not yet applied to the store, oldest first, and update what it touches."""
    log = BatchLog(store.spark, f"{store.root}/applied")
    done = log.applied()
    for day, rows in arrival_batches(readings).items():
        if rows != done.get(day):
            update(store.add(_batch(readings, day), day))
            log.record(day, rows)


def run_daily_merge(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Apply every arrival day with new readings; return the stored daily summary."""
    store = DayStore(spark, root)
    _apply_batches(readings, store, store.update_daily_summary)
    return store.daily_summary()


def incremental_daily_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily summary kept current batch by batch; resumes where a stopped run left off."""
    root = job_path(spark, "incremental_daily_merge", sf_dir, STATE_LAYOUT)
    return run_daily_merge(spark, load(spark, sf_dir, "readings"), root)


def run_safety_merge(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Apply every arrival day with new readings; return the stored daily safety counts."""
    store = DayStore(spark, root)
    _apply_batches(readings, store, store.update_safety_daily)
    return store.safety_daily()


def incremental_safety_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily safety counts kept current batch by batch, including late readings."""
    root = job_path(spark, "incremental_safety_merge", sf_dir, STATE_LAYOUT)
    return run_safety_merge(spark, load(spark, sf_dir, "readings"), root)
