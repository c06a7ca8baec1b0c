"""DuckDB SQL stating what the dashboard and monitoring jobs return."""

from fleetlens.plans.safety_sql import FLAGGED_CTES


def _with(body: str) -> str:
    return "WITH " + FLAGGED_CTES.strip() + "\n" + body.strip()


_DAILY = (
    ", daily AS (SELECT VehicleID, Date, avg(gps_speed) AS Avg_Speed, max(gps_speed) AS Max_Speed "
    "FROM clean GROUP BY VehicleID, Date)\n"
)

LIST_VEHICLES = _with("SELECT DISTINCT VehicleID FROM clean")
SPEED_TREND = _with(
    _DAILY + "SELECT Date, Avg_Speed, Max_Speed FROM daily WHERE VehicleID = (SELECT min(VehicleID) FROM daily) ORDER BY Date"
)
LEADING_SPEED_TRENDS = _with(
    _DAILY
    + "SELECT VehicleID, Date, Avg_Speed, Max_Speed FROM daily WHERE VehicleID IN "
    "(SELECT DISTINCT VehicleID FROM daily ORDER BY VehicleID LIMIT 3) ORDER BY VehicleID, Date"
)
CORRELATION_MATRIX = _with(
    """
, s AS (SELECT stddev_pop(gps_speed) AS sa, stddev_pop(rpm) AS sb, covar_pop(gps_speed, rpm) AS cab FROM clean)
SELECT 'gps_speed' AS feature_a, 'gps_speed' AS feature_b, CASE WHEN sa > 0 THEN 1.0 END AS corr FROM s UNION ALL
SELECT 'gps_speed', 'rpm', CASE WHEN sa > 0 AND sb > 0 THEN cab / (sa * sb) END FROM s UNION ALL
SELECT 'rpm', 'gps_speed', CASE WHEN sa > 0 AND sb > 0 THEN cab / (sa * sb) END FROM s UNION ALL
SELECT 'rpm', 'rpm', CASE WHEN sb > 0 THEN 1.0 END FROM s
"""
)
CORRELATION_BY_VEHICLE = _with(
    "SELECT VehicleID, CAST(count(*) AS BIGINT) AS readings, CASE WHEN count(*) >= 2 AND stddev_pop(gps_speed) > 0 "
    "AND stddev_pop(rpm) > 0 THEN covar_pop(gps_speed, rpm) / (stddev_pop(gps_speed) * stddev_pop(rpm)) END AS corr "
    "FROM clean GROUP BY VehicleID"
)
SPEED_RPM_HISTOGRAM = _with(
    "SELECT CAST(10 * floor(gps_speed / 10) AS DOUBLE) AS speed_bin, CAST(500 * floor(rpm / 500) AS DOUBLE) AS rpm_bin, "
    "CAST(count(*) AS BIGINT) AS readings FROM clean GROUP BY 1, 2"
)
TIMESTAMP_TIES = _with(
    'SELECT VehicleID, ts AS "timestamp", CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT reading_id) AS BIGINT) '
    "AS distinct_ids, min(gps_speed) AS speed_min, max(gps_speed) AS speed_max FROM clean GROUP BY VehicleID, ts "
    "HAVING count(*) >= 2"
)
LATE_ARRIVAL_COUNTS = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us("timestamp")) / 1e6 > 600) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS no_time,
       max((epoch_us(received_at) - epoch_us("timestamp")) / 1e6) AS max_delay_s
FROM readings GROUP BY 1
"""
DEDUPE_READINGS = """
SELECT reading_id, VehicleID, "timestamp", gps_speed, rpm, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn FROM readings) WHERE rn = 1
"""

STANDARDIZE_FEATURES = _with(
    """
, s AS (SELECT avg(gps_speed) AS ms, stddev_pop(gps_speed) AS ss, avg(rpm) AS mr, stddev_pop(rpm) AS sr FROM clean)
SELECT reading_id, CASE WHEN ss > 0 THEN (gps_speed - ms) / ss ELSE 0.0 END AS z_speed,
       CASE WHEN sr > 0 THEN (rpm - mr) / sr ELSE 0.0 END AS z_rpm
FROM clean, s
"""
)
