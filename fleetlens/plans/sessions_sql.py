"""DuckDB SQL stating what the sequence jobs return."""

from fleetlens.plans.safety_sql import FLAGGED_CTES


def _with(body: str) -> str:
    return "WITH " + FLAGGED_CTES.strip() + "\n" + body.strip()


EVENT_EPISODES = _with(
    """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY VehicleID ORDER BY ts, reading_id, gps_speed, rpm, acceleration IS NULL) AS pos
  FROM flagged
), long AS (
  SELECT VehicleID, pos, ts, gps_speed, e.Event, e.flag FROM ordered,
  (SELECT unnest([{'Event': 'OverSpeed', 'flag': OverSpeed}, {'Event': 'Idle', 'flag': Idle},
                  {'Event': 'HighRPM', 'flag': HighRPM}, {'Event': 'Harsh_Accel', 'flag': Harsh_Accel},
                  {'Event': 'Harsh_Brake', 'flag': Harsh_Brake}]) AS e)
), marked AS (
  SELECT *, CASE WHEN flag = 1 AND coalesce(LAG(flag) OVER (PARTITION BY VehicleID, Event ORDER BY pos), 0) = 0
                 THEN 1 ELSE 0 END AS start
  FROM long
), numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY VehicleID, Event ORDER BY pos ROWS UNBOUNDED PRECEDING) AS episode_no
  FROM marked WHERE flag = 1
)
SELECT VehicleID, Event, CAST(episode_no AS BIGINT) AS episode_no, min(ts) AS start_ts, max(ts) AS end_ts,
       CAST(count(*) AS BIGINT) AS readings, max(gps_speed) AS max_speed
FROM numbered GROUP BY VehicleID, Event, episode_no
"""
)
TRIP_SESSIONS = _with(
    """
, gaps AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 > 600 THEN 1 ELSE 0 END AS new_trip
  FROM seq
), trips AS (
  SELECT *, sum(new_trip) OVER (PARTITION BY VehicleID ORDER BY ts, reading_id, gps_speed, rpm, new_trip DESC ROWS UNBOUNDED PRECEDING) AS trip
  FROM gaps
)
SELECT VehicleID, min(ts) AS trip_start, max(ts) AS trip_end, CAST(count(*) AS BIGINT) AS readings,
       avg(gps_speed) AS avg_speed, max(gps_speed) AS max_speed
FROM trips GROUP BY VehicleID, trip
"""
)
DAILY_DISTANCE = _with(
    """
, pairs AS (
  SELECT VehicleID, Date, dt, LAG(gps_speed) OVER (PARTITION BY VehicleID ORDER BY ts, reading_id, gps_speed, rpm) AS prev_speed
  FROM acc
)
SELECT VehicleID, Date,
       coalesce(sum(CASE WHEN dt > 0 AND dt <= 60 THEN prev_speed * dt / 3600.0 END), 0.0) AS distance_km,
       CAST(count(*) FILTER (WHERE dt > 0 AND dt <= 60) AS BIGINT) AS pairs
FROM pairs GROUP BY VehicleID, Date
"""
)

VEHICLE_DAY_REPORT = _with(
    """
, pairs AS (
  SELECT *, LAG(gps_speed) OVER (PARTITION BY VehicleID ORDER BY ts, reading_id, gps_speed, rpm) AS prev_speed FROM flagged
), days AS (
  SELECT VehicleID, Date, CAST(count(*) AS BIGINT) AS Records, avg(gps_speed) AS Avg_Speed, max(gps_speed) AS Max_Speed,
         coalesce(sum(CASE WHEN dt > 0 AND dt <= 60 THEN prev_speed * dt / 3600.0 END), 0.0) AS distance_km,
         CAST(sum(OverSpeed) AS BIGINT) AS OverSpeed_Count, CAST(sum(Idle) AS BIGINT) AS Idle_Count,
         CAST(sum(HighRPM) AS BIGINT) AS HighRPM_Count, CAST(sum(Harsh_Accel) AS BIGINT) AS Harsh_Accel_Count,
         CAST(sum(Harsh_Brake) AS BIGINT) AS Harsh_Brake_Count
  FROM pairs GROUP BY VehicleID, Date
)
SELECT VehicleID, Date, Records, Avg_Speed, Max_Speed, distance_km, OverSpeed_Count, Idle_Count, HighRPM_Count,
       Harsh_Accel_Count, Harsh_Brake_Count,
       round_even(least(greatest(100.0 - (3.0 * (OverSpeed_Count / Records) + 4.0 * (Harsh_Accel_Count / Records)
       + 4.5 * (Harsh_Brake_Count / Records) + 2.0 * (HighRPM_Count / Records) + 0.8 * (Idle_Count / Records)) * 20.0,
       0.0), 100.0) * 100, 0) / 100 AS Safety_Score
FROM days
"""
)
