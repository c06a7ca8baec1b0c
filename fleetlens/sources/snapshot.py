"""Publishing report tables to a document store and loading them back.

A store is any Spark data source plus options, e.g. the MongoDB Spark
connector (``format="mongodb"`` with connection and database options; each
table is a collection).  Folder-based formats such as JSON or Parquet store
each table under ``root/<name>``, where readers see the old snapshot until the
new one is whole.  With a connector, that depends on how it overwrites.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import REPORT_DDL, schema_of
from fleetlens.sources.reports import read_report
from fleetlens.sources.versions import current_version, replace_table

log = logging.getLogger(__name__)

STORE_ID = "_id"


@dataclass(frozen=True)
class DocumentStore:
    """Where snapshots live: a data source format, its options and, for folder formats, a root."""

    format: str = "json"
    options: dict[str, str] = field(default_factory=dict)
    root: str | None = None
    collection_option: str = "collection"

    def write(self, df: DataFrame, name: str) -> None:
        writer = df.write.format(self.format).options(**self.options)
        if self.root is None:
            writer.mode("overwrite").option(self.collection_option, name).save()
        else:
            replace_table(df.sparkSession, writer, self._folder(name))

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        if self.root is None:
            return reader.option(self.collection_option, name).load()
        return reader.load(current_version(spark, self._folder(name)) or self._folder(name))

    def _folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def publish_snapshot(tables: dict[str, DataFrame], store: DocumentStore) -> dict[str, str]:
    """Replace each table's collection with its rows.

    An empty table leaves its old collection in place.  Each table is
    published on its own: a failure is logged and reported for that table and
    the others still go out.  Returns ``{name: "published" | "skipped_empty" | "failed: ..."}``.
    """
    status: dict[str, str] = {}
    for name, df in tables.items():
        try:
            if df.isEmpty():
                log.warning("snapshot %s is empty; keeping the previous collection", name)
                status[name] = "skipped_empty"
                continue
            store.write(df, name)
            status[name] = "published"
        except Exception as exc:  # one table's failure must not stop the others
            log.error("publishing snapshot %s failed: %s", name, exc)
            status[name] = f"failed: {type(exc).__name__}"
    return status


def read_snapshot(spark: SparkSession, store: DocumentStore, name: str) -> DataFrame:
    """One collection with the report's declared schema, without the store's own id field."""
    df = store.read(spark, name, schema_of(REPORT_DDL[name]))
    df = df.drop(STORE_ID) if STORE_ID in df.columns else df
    df.limit(1).collect()
    return df


def load_dashboard_tables(
    spark: SparkSession, store: DocumentStore, fallback_root: str, names=("daily_summary", "safety_daily", "driving_clusters", "safety_summary")
) -> tuple[dict[str, DataFrame], str]:
    """Load the dashboard's tables from the store; if any read fails, load all of them from the
    report folder instead (a missing report there gives an empty table).  An empty collection is
    not a failure.  Returns the tables and which source served them."""
    try:
        return {n: read_snapshot(spark, store, n) for n in names}, "store"
    except Exception as exc:
        log.warning("document store unavailable (%s); loading reports from %s", type(exc).__name__, fallback_root)
        return {n: read_report(spark, fallback_root, n) for n in names}, "reports"
