"""The four report tables: write with a header, reload with a declared schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from fleetlens.schemas import REPORT_DDL, REPORT_ORDER, schema_of
from fleetlens.sources.versions import current_version, replace_table

log = logging.getLogger(__name__)


# Ids are exact text: outer spaces, quotes and line breaks stay, and an empty id differs from a missing one.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "escape": '"',
}


def report_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def order_report(df: DataFrame, name: str) -> DataFrame:
    """Sort a report as it is stored: daily tables by vehicle and date, the summary by vehicle."""
    order = REPORT_ORDER[name]
    return df.orderBy(*order) if order else df


def write_report(df: DataFrame, root: str, name: str, format: str = "csv") -> str:
    """Replace report ``name`` under ``root`` (overwrite, never append); returns the folder written.

    Columns are put in the report's declared order and rows sorted as the
    report specifies.  An empty frame still writes its header or schema.
    Readers see the earlier report until this one is stored whole.
    """
    schema = schema_of(REPORT_DDL[name])
    out = df.select(*[df[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in schema.fields])
    out = order_report(out, name)
    writer = out.write.format(format).options(**(CSV_OPTIONS if format == "csv" else {}))
    return replace_table(df.sparkSession, writer, report_path(root, name))


def read_report(spark: SparkSession, root: str, name: str, format: str = "csv", check: bool = True) -> DataFrame:
    """Load a stored report with its declared schema.

    A missing or unreadable report gives an empty table with the same schema
    and a warning, not an error.  ``check=False`` is for reports this run has
    just written: no row is read ahead, and any fault is raised.  Files that
    another program put straight into the report's folder are read as well.
    """
    schema = schema_of(REPORT_DDL[name])
    path = report_path(root, name)
    path = current_version(spark, path) or path

    def load() -> DataFrame:
        reader = spark.read.schema(schema)
        if format == "csv":
            return reader.options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(path)
        return reader.format(format).load(path)

    if not check:
        return load()
    try:
        df = load()
        df.limit(1).collect()
        return df
    except (AnalysisException, Exception) as exc:  # unreadable files surface as several exception types
        log.warning("report %s could not be read (%s); using an empty table", path, type(exc).__name__)
        return spark.createDataFrame([], schema)
