"""Declared schemas of the inputs and of the report tables."""

from __future__ import annotations

from pyspark.sql import types as T

from fleetlens.config import COUNT_COLUMNS

_COUNTS = ", ".join(f"{c} BIGINT" for c in COUNT_COLUMNS)

READINGS_DDL = (
    "reading_id BIGINT, VehicleID STRING, timestamp TIMESTAMP, gps_speed DOUBLE, rpm DOUBLE, received_at TIMESTAMP"
)
RAW_FEED_DDL = "deviceID STRING, timeStamp STRING, gps_speed STRING, rpm STRING, file_name STRING, line_no BIGINT"
IMU_DDL = (
    "reading_id BIGINT, VehicleID STRING, timestamp TIMESTAMP, gps_speed DOUBLE, rpm DOUBLE, acceleration DOUBLE"
)

DAILY_SUMMARY_DDL = (
    "VehicleID STRING, Date DATE, Avg_Speed DOUBLE, Max_Speed DOUBLE, Avg_RPM DOUBLE, Max_RPM DOUBLE, Records BIGINT"
)
SAFETY_DAILY_DDL = f"VehicleID STRING, Date DATE, {_COUNTS}, Records BIGINT"
SAFETY_SUMMARY_DDL = (
    f"VehicleID STRING, {_COUNTS}, Total_Records BIGINT, Records BIGINT, Safety_Score DOUBLE, "
    "Risk_Cluster INT, Risk_Label STRING"
)
DRIVING_CLUSTERS_DDL = "gps_speed DOUBLE, rpm DOUBLE, Cluster INT"
WEEKLY_RISK_DDL = (
    "VehicleID STRING, week_start DATE, Safety_Score DOUBLE, Risk_Label STRING, Previous_Score DOUBLE, "
    "Previous_Label STRING, Change STRING"
)
WEEKLY_RISK_MOVES_DDL = "week_start DATE, Previous_Label STRING, Risk_Label STRING, vehicles BIGINT"
CLEAN_CSV_DDL = (
    "file_name STRING, line_no BIGINT, VehicleID STRING, timestamp TIMESTAMP, Date DATE, gps_speed DOUBLE, rpm DOUBLE"
)

REPORT_DDL = {
    "daily_summary": DAILY_SUMMARY_DDL,
    "safety_daily": SAFETY_DAILY_DDL,
    "safety_summary": SAFETY_SUMMARY_DDL,
    "driving_clusters": DRIVING_CLUSTERS_DDL,
    "weekly_risk": WEEKLY_RISK_DDL,
    "weekly_risk_moves": WEEKLY_RISK_MOVES_DDL,
}

# Sort order of each report when it is written.
REPORT_ORDER = {
    "daily_summary": ("VehicleID", "Date"),
    "safety_daily": ("VehicleID", "Date"),
    "safety_summary": ("VehicleID",),
    "driving_clusters": (),
    "weekly_risk": ("VehicleID", "week_start"),
    "weekly_risk_moves": ("week_start", "Previous_Label", "Risk_Label"),
}


def schema_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)
