"""DuckDB SQL stating what the accelerometer-unit jobs return, over a view named imu_readings."""

IMU_CTES = """
iclean AS (
  SELECT reading_id, VehicleID, "timestamp" AS ts, gps_speed, rpm,
         CASE WHEN isnan(acceleration) THEN NULL ELSE acceleration END AS acceleration
  FROM imu_readings
  WHERE VehicleID IS NOT NULL AND "timestamp" IS NOT NULL AND gps_speed IS NOT NULL AND rpm IS NOT NULL
    AND NOT isnan(gps_speed) AND NOT isnan(rpm) AND gps_speed >= 0
),
iflag AS (
  SELECT *, CAST(timezone('UTC', ts) AS DATE) AS Date,
         CASE WHEN gps_speed > 80 THEN 1 ELSE 0 END AS OverSpeed, CASE WHEN gps_speed < 5 THEN 1 ELSE 0 END AS Idle,
         CASE WHEN rpm > 4000 THEN 1 ELSE 0 END AS HighRPM, CASE WHEN acceleration > 2.5 THEN 1 ELSE 0 END AS Harsh_Accel,
         CASE WHEN acceleration < -2.5 THEN 1 ELSE 0 END AS Harsh_Brake
  FROM iclean
)
"""


def _with(body: str) -> str:
    return "WITH " + IMU_CTES.strip() + "\n" + body.strip()


SUPPLIED_ACCELERATION = _with(
    'SELECT reading_id, VehicleID, ts AS "timestamp", gps_speed, rpm, acceleration, OverSpeed, Idle, HighRPM, '
    "Harsh_Accel, Harsh_Brake FROM iflag"
)
IMU_SAFETY_REPORT = _with(
    """
, s AS (
  SELECT VehicleID, CAST(sum(OverSpeed) AS BIGINT) AS OverSpeed_Count, CAST(sum(Idle) AS BIGINT) AS Idle_Count,
         CAST(sum(HighRPM) AS BIGINT) AS HighRPM_Count, CAST(sum(Harsh_Accel) AS BIGINT) AS Harsh_Accel_Count,
         CAST(sum(Harsh_Brake) AS BIGINT) AS Harsh_Brake_Count, CAST(count(*) AS BIGINT) AS Total_Records
  FROM iflag GROUP BY VehicleID
)
SELECT *, Total_Records AS Records,
       round_even(least(greatest(100.0 - (3.0 * (OverSpeed_Count / Total_Records) + 4.0 * (Harsh_Accel_Count / Total_Records)
       + 4.5 * (Harsh_Brake_Count / Total_Records) + 2.0 * (HighRPM_Count / Total_Records)
       + 0.8 * (Idle_Count / Total_Records)) * 20.0, 0.0), 100.0) * 100, 0) / 100 AS Safety_Score
FROM s
"""
)
ACCEL_AGREEMENT = _with(
    """
, seq AS (
  SELECT *, LAG(gps_speed * (CAST(1000.0 AS DOUBLE) / CAST(3600.0 AS DOUBLE))) OVER w AS prev_mps, LAG(ts) OVER w AS prev_ts
  FROM iclean WINDOW w AS (PARTITION BY VehicleID ORDER BY ts, reading_id, gps_speed, rpm)
), d AS (
  SELECT *, CASE WHEN dt > 0 THEN (gps_speed * (CAST(1000.0 AS DOUBLE) / CAST(3600.0 AS DOUBLE)) - prev_mps) / dt END AS derived
  FROM (SELECT *, CAST(floor(epoch_us(ts) / 1e6) AS BIGINT) - CAST(floor(epoch_us(prev_ts) / 1e6) AS BIGINT) AS dt FROM seq)
)
SELECT VehicleID, CAST(count(*) FILTER (WHERE acceleration IS NOT NULL AND derived IS NOT NULL) AS BIGINT) AS compared,
       avg(abs(acceleration - derived)) FILTER (WHERE acceleration IS NOT NULL AND derived IS NOT NULL) AS mean_abs_diff,
       avg(CASE WHEN (abs(acceleration) > 2.5) = (abs(derived) > 2.5) THEN 1.0 ELSE 0.0 END)
           FILTER (WHERE acceleration IS NOT NULL AND derived IS NOT NULL) AS flag_agreement
FROM d GROUP BY VehicleID
"""
)
