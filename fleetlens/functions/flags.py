"""The five unsafe-driving flags, each 0 or 1 and never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_CONFIG, SafetyConfig


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def is_overspeed(speed: Column, limit: float) -> Column:
    return _flag(speed > limit)


def is_idle(speed: Column, limit: float) -> Column:
    """Below the idle speed, whatever the RPM or duration."""
    return _flag(speed < limit)


def is_high_rpm(rpm: Column, limit: float) -> Column:
    return _flag(rpm > limit)


def is_harsh_accel(acc: Column, limit: float) -> Column:
    """A null acceleration is not harsh."""
    return _flag(acc > limit)


def is_harsh_brake(acc: Column, limit: float) -> Column:
    return _flag(acc < limit)


def flag_columns(cfg: SafetyConfig = DEFAULT_CONFIG, acceleration: str = "acceleration") -> dict[str, Column]:
    """All five flags keyed by event name, for ``withColumns``."""
    speed, rpm, acc = F.col("gps_speed"), F.col("rpm"), F.col(acceleration)
    return {
        "OverSpeed": is_overspeed(speed, cfg.overspeed_kmh),
        "Idle": is_idle(speed, cfg.idle_kmh),
        "HighRPM": is_high_rpm(rpm, cfg.high_rpm),
        "Harsh_Accel": is_harsh_accel(acc, cfg.harsh_accel_mps2),
        "Harsh_Brake": is_harsh_brake(acc, cfg.harsh_brake_mps2),
    }
