"""Previous reading, acceleration and the unsafe-driving flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_CONFIG, EVENTS, KMH_TO_MPS, SafetyConfig
from fleetlens.functions.flags import flag_columns
from fleetlens.functions.numeric import nan_to_null
from fleetlens.functions.timeparse import epoch_seconds
from fleetlens.operators.sequence import with_previous

# Order of one vehicle's readings: device time, then the columns that break
# ties between readings stamped with the same time.
READING_ORDER = ("timestamp", "reading_id", "gps_speed", "rpm")


def with_previous_reading(
    df: DataFrame, order: Sequence[str] = READING_ORDER, cfg: SafetyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``speed_mps``, ``prev_speed_mps`` and ``prev_timestamp``: the same
    vehicle's preceding reading in ``order``, across day boundaries."""
    x = df.withColumn("speed_mps", F.col("gps_speed") * F.lit(KMH_TO_MPS))
    return with_previous(
        x, ["VehicleID"], order, ["timestamp", "speed_mps"], cfg.sequence_bucket_seconds
    )


def derive_acceleration(
    df: DataFrame, order: Sequence[str] = READING_ORDER, cfg: SafetyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``acceleration`` (m/s²) from the change in speed since the previous reading.

    Speeds are converted to m/s before subtracting; ``dt`` is the difference
    of whole epoch seconds.  Null on a vehicle's first reading or when dt <= 0.
    """
    x = with_previous_reading(df, order, cfg)
    dt = epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")
    acc = F.when(dt > 0, (F.col("speed_mps") - F.col("prev_speed_mps")) / dt)
    return x.withColumn("acceleration", acc).drop("speed_mps", "prev_speed_mps", "prev_timestamp")


def with_acceleration(
    df: DataFrame, order: Sequence[str] = READING_ORDER, cfg: SafetyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Use a supplied ``acceleration`` column as is (NaN as null, nulls not
    filled); derive it only when the input has none.  The choice is made while
    building the plan, so supplied values never cost a window."""
    if "acceleration" in df.columns:
        return df.withColumn("acceleration", nan_to_null(F.col("acceleration").cast("double")))
    return derive_acceleration(df, order, cfg)


def flag_events(df: DataFrame, cfg: SafetyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the five 0/1 flags ``OverSpeed, Idle, HighRPM, Harsh_Accel, Harsh_Brake``."""
    return df.withColumns(flag_columns(cfg))


def flagged_readings(
    clean: DataFrame, order: Sequence[str] = READING_ORDER, cfg: SafetyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Clean readings with acceleration and flags."""
    return flag_events(with_acceleration(clean, order, cfg), cfg)


FLAG_COLUMNS = EVENTS
