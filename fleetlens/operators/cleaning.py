"""Column resolution, validation and cleaning of raw or typed readings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import as_double, nan_to_null
from fleetlens.functions.timeparse import TIME_FORMATS, parse_time_text

log = logging.getLogger(__name__)

REQUIRED = ("VehicleID", "gps_speed", "rpm")
VEHICLE_ALIAS = "deviceID"
TIME_COLUMNS = ("timeStamp", "timestamp")


class MissingColumnsError(ValueError):
    """Raised when an input lacks a required reading column."""

    def __init__(self, missing: list[str]):
        super().__init__(f"input is missing required column(s): {', '.join(missing)}")
        self.missing = missing


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename ``deviceID`` to ``VehicleID``, unless a ``VehicleID`` column already exists."""
    if VEHICLE_ALIAS in df.columns and "VehicleID" not in df.columns:
        return df.withColumnRenamed(VEHICLE_ALIAS, "VehicleID")
    return df


def time_column(df: DataFrame) -> str | None:
    """Name of the time column: ``timeStamp`` is preferred over ``timestamp``."""
    for name in TIME_COLUMNS:
        if name in df.columns:
            return name
    return None


def missing_columns(df: DataFrame) -> list[str]:
    """Required reading columns absent after alias resolution, in a fixed order."""
    cols = normalize_columns(df).columns
    return [c for c in REQUIRED if c not in cols]


def require_columns(df: DataFrame) -> DataFrame:
    """Stop with an error naming the missing columns; otherwise pass the frame on."""
    missing = missing_columns(df)
    if missing:
        raise MissingColumnsError(missing)
    return df


def resolve_time_column(df: DataFrame, formats: tuple[str, ...] = TIME_FORMATS) -> DataFrame:
    """Give the frame one ``timestamp`` column of type TIMESTAMP.

    Text is parsed by ``formats``; a typed timestamp passes through.  Without
    any time column every reading counts as untimed, so cleaning keeps none.
    """
    name = time_column(df)
    if name is None:
        log.warning("input has no time column; every reading is untimed and will be dropped")
        return df.withColumn("timestamp", F.lit(None).cast("timestamp"))
    dtype = dict(df.dtypes)[name]
    col = F.col(f"`{name}`")
    if dtype == "string":
        parsed = parse_time_text(col, formats)
    elif dtype in ("timestamp", "timestamp_ntz", "date"):
        parsed = col.cast("timestamp")
    else:
        parsed = F.lit(None).cast("timestamp")
    others = [F.col(f"`{c}`") for c in df.columns if c != name]
    return df.select(*others, parsed.alias("timestamp"))


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy text parsing.

    A small export (one file, one row group) arrives as a single partition and
    would be parsed by one task; large inputs already have more partitions than
    cores and are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def typed_readings(df: DataFrame, formats: tuple[str, ...] = TIME_FORMATS) -> DataFrame:
    """Resolve aliases and types without dropping anything.

    ``VehicleID`` keeps its exact text (case and spaces); empty text is null.
    Speed and RPM become doubles (unreadable text and NaN become null).
    """
    df = require_columns(normalize_columns(df))
    if any(t == "string" for c, t in df.dtypes if c in ("gps_speed", "rpm", *TIME_COLUMNS)):
        df = spread_for_parsing(df)
    df = resolve_time_column(df, formats)
    dtypes = dict(df.dtypes)
    vehicle = F.col("VehicleID").cast("string")
    return df.withColumns(
        {
            "VehicleID": F.when(vehicle != "", vehicle),
            "gps_speed": as_double(F.col("gps_speed"), dtypes["gps_speed"]),
            "rpm": as_double(F.col("rpm"), dtypes["rpm"]),
        }
    )


def keep_condition() -> Column:
    """True for a reading that survives cleaning (on typed columns)."""
    return (
        F.col("VehicleID").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("gps_speed").isNotNull()
        & F.col("rpm").isNotNull()
        & (F.col("gps_speed") >= 0)
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop readings with a null (or NaN) vehicle, speed or RPM."""
    speed, rpm = nan_to_null(F.col("gps_speed")), nan_to_null(F.col("rpm"))
    return df.filter(F.col("VehicleID").isNotNull() & speed.isNotNull() & rpm.isNotNull())


def drop_untimed(df: DataFrame) -> DataFrame:
    """Drop readings whose time did not parse."""
    return df.filter(F.col("timestamp").isNotNull())


def drop_negative_speed(df: DataFrame) -> DataFrame:
    """Keep speeds at or above 0 (RPM has no range check)."""
    return df.filter(F.col("gps_speed") >= 0)


def with_date(df: DataFrame) -> DataFrame:
    """Calendar day of the reading (session time zone; the jobs pin it to UTC)."""
    return df.withColumn("Date", F.to_date("timestamp"))


def clean_readings(df: DataFrame, formats: tuple[str, ...] = TIME_FORMATS) -> DataFrame:
    """Typed readings with a vehicle, a time, a speed and an RPM, speed >= 0, plus ``Date``.

    RPM has no range check and repeated rows all stay.
    """
    typed = typed_readings(df, formats)
    return with_date(drop_negative_speed(drop_untimed(drop_incomplete(typed))))


def clean_typed(df: DataFrame) -> DataFrame:
    """Cleaning for an already typed table: drop null/NaN vehicle, time, speed or RPM and negative speed.

    Values are carried unchanged (no cast); ``Date`` is added.
    """
    return with_date(df.filter(typed_keep_condition()))


def typed_keep_condition() -> Column:
    """True for a typed reading that survives cleaning (NaN counts as missing)."""
    speed_ok = nan_to_null(F.col("gps_speed")).isNotNull() & (F.col("gps_speed") >= 0)
    rpm_ok = nan_to_null(F.col("rpm")).isNotNull()
    return F.col("VehicleID").isNotNull() & F.col("timestamp").isNotNull() & speed_ok & rpm_ok


def ingest_counts(raw: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Rows loaded and rows kept, in one pass over the input."""
    typed = typed if typed is not None else typed_readings(raw)
    return typed.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(keep_condition()).alias("rows_kept"),
    )


def typed_counts(df: DataFrame) -> DataFrame:
    """Rows loaded and rows that :func:`clean_typed` keeps."""
    return df.agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_if(typed_keep_condition()).alias("rows_kept"))


# Rules of the CSV quarantine, checked in this order; the first failure is the reason.
REJECT_REASONS = ("missing_vehicle", "bad_speed", "bad_rpm", "bad_timestamp", "negative_speed")


def _reject_rules() -> list[tuple[str, Column]]:
    conds = [
        F.col("VehicleID").isNull(),
        F.col("gps_speed").isNull(),
        F.col("rpm").isNull(),
        F.col("timestamp").isNull(),
        F.col("gps_speed") < 0,
    ]
    return list(zip(REJECT_REASONS, conds))


def reject_reason() -> Column:
    """First failing cleaning rule of a typed reading, null when it is kept."""
    expr = None
    for reason, cond in _reject_rules():
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def csv_readings(raw: DataFrame, formats: tuple[str, ...] = TIME_FORMATS) -> DataFrame:
    """Raw CSV lines with their typed fields next to the original text.

    Adds VehicleID, timestamp, gps_speed and rpm (typed) and keeps the raw
    ``deviceID``/``timeStamp``/``gps_speed``/``rpm`` text as ``raw_*`` columns.
    """
    require_columns(raw)
    keep_raw = {f"raw_{c}": F.col(f"`{c}`") for c in (VEHICLE_ALIAS, "timeStamp", "gps_speed", "rpm") if c in raw.columns}
    return typed_readings(raw.withColumns(keep_raw), formats)


def split_csv_lines(raw: DataFrame, formats: tuple[str, ...] = TIME_FORMATS) -> DataFrame:
    """Every CSV line with its typed fields and ``reason`` (null for kept lines)."""
    return csv_readings(raw, formats).withColumn("reason", reject_reason())
