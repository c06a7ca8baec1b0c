"""The whole batch job and its report, snapshot and reload steps, as jobs over a table folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.motion import READING_ORDER
from fleetlens.plans.common import load
from fleetlens.plans.pipeline import REPORTS, run_pipeline
from fleetlens.sources import snapshot
from fleetlens.sources.reports import read_report, write_report
from fleetlens.operators import rollups
from fleetlens.operators.cleaning import clean_typed
from fleetlens.sources.storage import job_path

log = logging.getLogger(__name__)

# Raw CSV lines are ordered by device time, then by where the line was exported.
CSV_ORDER = ("timestamp", "file_name", "line_no")


def fleet_safety_from_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The batch job over the typed readings table; returns the labelled vehicle summary."""
    root = job_path(spark, "fleet_safety_from_readings", sf_dir, "reports")
    result = run_pipeline(load(spark, sf_dir, "readings"), root, order=READING_ORDER, typed=True)
    return result.tables["safety_summary"]


def fleet_safety_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The batch job over raw gateway CSV lines; returns the labelled vehicle summary."""
    root = job_path(spark, "fleet_safety_report", sf_dir, "reports")
    result = run_pipeline(load(spark, sf_dir, "raw_feed"), root, order=CSV_ORDER, typed=False)
    return result.tables["safety_summary"]


def write_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the four reports (replacing earlier ones) and return the stored safety summary."""
    root = job_path(spark, "write_reports", sf_dir, "reports")
    return run_pipeline(load(spark, sf_dir, "readings"), root).tables["safety_summary"]


def report_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the daily summary as a report and load it back with its declared schema."""
    root = job_path(spark, "report_roundtrip", sf_dir, "reports")
    daily = rollups.daily_summary(clean_typed(load(spark, sf_dir, "readings")))
    write_report(daily, root, "daily_summary")
    return read_report(spark, root, "daily_summary")


def publish_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the four tables to the document store and return the stored safety summary."""
    root = job_path(spark, "publish_snapshot", sf_dir, "reports")
    tables = run_pipeline(load(spark, sf_dir, "readings"), root).tables
    store = snapshot.DocumentStore(format="json", root=job_path(spark, "publish_snapshot", sf_dir, "store"))
    status = snapshot.publish_snapshot({n: tables[n] for n in REPORTS}, store)
    log.info("snapshot publish status: %s", status)
    return snapshot.read_snapshot(spark, store, "safety_summary")


def snapshot_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the dashboard's vehicle summary from the document store, falling back to the
    report folder when the store cannot be read."""
    reports = job_path(spark, "snapshot_fallback", sf_dir, "reports")
    run_pipeline(load(spark, sf_dir, "readings"), reports)
    # This store was never published to, so it cannot be read and the reports serve.
    store = snapshot.DocumentStore(format="json", root=job_path(spark, "snapshot_fallback", sf_dir, "missing_store"))
    tables, source = snapshot.load_dashboard_tables(spark, store, reports)
    log.info("dashboard tables loaded from %s", source)
    return tables["safety_summary"]
