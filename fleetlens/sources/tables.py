"""Reading the reading tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import RAW_FEED_DDL


def _one_time_column(df: DataFrame) -> DataFrame:
    """Keep ``timeStamp`` of a CSV that also has ``timestamp``.

    Such names are the same to Spark, which tells them apart by appending each one's position.
    """
    positions = {name: f"{name}{i}" for i, given in enumerate(df.columns) for name in ("timeStamp", "timestamp") if given == f"{name}{i}"}
    if len(positions) < 2:
        return df
    return df.drop(positions["timestamp"]).withColumnRenamed(positions["timeStamp"], "timeStamp")


def read_readings(spark: SparkSession, path: str, format: str = "parquet", **options: str) -> DataFrame:
    """Scan readings.  CSV is read as text with a header (types are resolved by cleaning);
    a missing path fails."""
    reader = spark.read.options(**options)
    if format == "csv":
        return _one_time_column(reader.option("header", True).option("inferSchema", False).csv(path))
    return reader.format(format).load(path)


def read_raw_csv(spark: SparkSession, path: str, schema: str = RAW_FEED_DDL) -> DataFrame:
    """Scan exported gateway CSV files with a declared all-text schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
