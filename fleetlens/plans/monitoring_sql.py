"""DuckDB SQL stating what the monitoring and whole-fleet jobs return."""

from fleetlens.plans.imu_sql import IMU_CTES
from fleetlens.plans.ingest_sql import TYPED_CTE
from fleetlens.plans.safety_sql import FLAGGED_CTES, RISK_CTES
from fleetlens.plans.sessions_sql import DAILY_DISTANCE

_SCORE = """round_even(least(greatest(100.0 - (3.0 * (OverSpeed_Count / Records) + 4.0 * (Harsh_Accel_Count / Records)
  + 4.5 * (Harsh_Brake_Count / Records) + 2.0 * (HighRPM_Count / Records) + 0.8 * (Idle_Count / Records)) * 20.0, 0.0), 100.0) * 100, 0) / 100"""

# Every vehicle-day computed anew from the readings that had arrived by its end.
PUBLISHED_VS_FINAL_SCORES = f"""WITH {FLAGGED_CTES.strip()},
known AS (
  SELECT d.Date AS day, c.*, c.gps_speed * (CAST(1000.0 AS DOUBLE) / CAST(3600.0 AS DOUBLE)) AS speed
  FROM (SELECT DISTINCT VehicleID, Date FROM clean) d JOIN clean c
    ON c.VehicleID = d.VehicleID AND c.Date <= d.Date AND CAST(timezone('UTC', c.received_at) AS DATE) <= d.Date
),
steps AS (
  SELECT *, speed - lag(speed) OVER w AS change,
         CAST(floor(epoch_us(ts) / 1000000.0) AS BIGINT) - CAST(floor(epoch_us(lag(ts) OVER w) / 1000000.0) AS BIGINT) AS dt
  FROM known WINDOW w AS (PARTITION BY VehicleID, day ORDER BY ts, reading_id, gps_speed, rpm)
),
published AS (
  SELECT VehicleID, Date, count(*) AS Records, count(*) FILTER (WHERE gps_speed > 80) AS OverSpeed_Count,
         count(*) FILTER (WHERE gps_speed < 5) AS Idle_Count, count(*) FILTER (WHERE rpm > 4000) AS HighRPM_Count,
         count(*) FILTER (WHERE dt > 0 AND change / dt > 2.5) AS Harsh_Accel_Count,
         count(*) FILTER (WHERE dt > 0 AND change / dt < -2.5) AS Harsh_Brake_Count
  FROM steps WHERE Date = day GROUP BY VehicleID, Date
)
SELECT f.VehicleID, f.Date, CAST(coalesce(p.Records, 0) AS BIGINT) AS Records_Published, f.Records AS Records_Final,
       p.Score AS Score_Published, f.Score AS Score_Final
FROM (SELECT *, {_SCORE} AS Score FROM sdaily) f LEFT JOIN (SELECT *, {_SCORE} AS Score FROM published) p USING (VehicleID, Date)
"""

# Each day's line fitted anew to all earlier readings.
ENGINE_RPM_DRIFT = f"""WITH {FLAGGED_CTES.strip()},
usable AS (SELECT * FROM clean WHERE year(Date) <> 1970 AND rpm > 0 AND rpm <> 65535),
days AS (SELECT VehicleID, Date, avg(gps_speed) AS Avg_Speed, avg(rpm) AS Avg_RPM FROM usable GROUP BY VehicleID, Date),
fits AS (
  SELECT d.VehicleID, d.Date, d.Avg_Speed, d.Avg_RPM, CAST(count(u.rpm) AS BIGINT) AS baseline_readings,
         CASE WHEN count(DISTINCT u.gps_speed) > 1
              THEN regr_intercept(u.rpm, u.gps_speed) + regr_slope(u.rpm, u.gps_speed) * d.Avg_Speed END AS Expected_RPM
  FROM days d LEFT JOIN usable u ON u.VehicleID = d.VehicleID AND u.Date < d.Date
  GROUP BY d.VehicleID, d.Date, d.Avg_Speed, d.Avg_RPM
)
SELECT *, CASE WHEN Expected_RPM > 0 THEN Avg_RPM / Expected_RPM END AS rpm_ratio FROM fits
"""

SCORE_RELIABILITY = f"""WITH {FLAGGED_CTES.strip()},
without AS (
  SELECT a.VehicleID, a.Date, sum(b.Records) AS R, least(greatest(100.0 - (3.0 * (sum(b.OverSpeed_Count) / R) + 4.0 * (sum(b.Harsh_Accel_Count) / R)
         + 4.5 * (sum(b.Harsh_Brake_Count) / R) + 2.0 * (sum(b.HighRPM_Count) / R) + 0.8 * (sum(b.Idle_Count) / R)) * 20.0, 0.0), 100.0) AS score
  FROM sdaily a LEFT JOIN sdaily b ON a.VehicleID = b.VehicleID AND a.Date <> b.Date GROUP BY a.VehicleID, a.Date
)
SELECT VehicleID, any_value(Safety_Score) AS Safety_Score, CAST(count(*) AS BIGINT) AS days,
       CASE WHEN count(*) > 1 THEN min(score) END AS Lowest_Score, CASE WHEN count(*) > 1 THEN max(score) END AS Highest_Score,
       CASE WHEN count(*) > 1 THEN round(sqrt((count(*) - 1) * var_pop(score)), 6) END AS Std_Error
FROM without JOIN scored USING (VehicleID) GROUP BY VehicleID
"""

VEHICLE_DAY_DISTANCE_VS_SPEED = f"""
SELECT VehicleID, Date, distance_km, pairs, Avg_Speed, Max_Speed, Avg_RPM, Max_RPM, Records
FROM ({DAILY_DISTANCE}) JOIN (
  WITH {FLAGGED_CTES.strip()} SELECT VehicleID, Date, avg(gps_speed) AS Avg_Speed, max(gps_speed) AS Max_Speed, avg(rpm) AS Avg_RPM,
  max(rpm) AS Max_RPM, CAST(count(*) AS BIGINT) AS Records FROM clean GROUP BY VehicleID, Date
) USING (VehicleID, Date)
"""

# The three feeds' kept rows under one spelling of each id; acceleration stays within a feed.
_FLEET_CLEAN = f"""{FLAGGED_CTES[: FLAGGED_CTES.index("seq AS (")].replace("clean AS (", "typed_rows AS (").strip()}
{IMU_CTES.strip()},
{TYPED_CTE.strip()},
feeds AS (
  SELECT 1 AS feed, VehicleID, ts, Date, gps_speed, rpm, NULL AS supplied, '' AS file, reading_id AS message FROM typed_rows
  UNION ALL
  SELECT 2, VehicleID, timezone('UTC', ts), CAST(ts AS DATE), gps_speed, rpm, NULL, file_name, line_no FROM checked WHERE reason IS NULL
  UNION ALL
  SELECT 3, VehicleID, ts, Date, gps_speed, rpm, acceleration, '', reading_id FROM iflag
),
clean AS (SELECT * REPLACE (upper(trim(VehicleID)) AS VehicleID) FROM feeds WHERE trim(VehicleID) <> ''),"""
_FLEET_STEPS = (
    FLAGGED_CTES[FLAGGED_CTES.index("seq AS (") :]
    .replace("PARTITION BY VehicleID ORDER BY ts, reading_id, gps_speed, rpm", "PARTITION BY feed, VehicleID ORDER BY ts, file, message, gps_speed, rpm")
    .replace("CASE WHEN dt > 0 THEN (mps - prev_mps) / dt END", "CASE WHEN feed = 3 THEN supplied WHEN dt > 0 THEN (mps - prev_mps) / dt END")
)
WHOLE_FLEET_SAFETY_REPORT = f"""WITH {_FLEET_CLEAN}
{_FLEET_STEPS.strip()}
{RISK_CTES.strip()}
SELECT VehicleID, OverSpeed_Count, Idle_Count, HighRPM_Count, Harsh_Accel_Count, Harsh_Brake_Count,
       Total_Records, CAST(R AS BIGINT) AS Records, Safety_Score, Risk_Cluster, Risk_Label FROM risk
"""
