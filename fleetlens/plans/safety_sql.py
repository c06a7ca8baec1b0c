"""DuckDB SQL stating what the safety jobs return, over views named after the tables.

The tests run these next to the Spark jobs and compare results.  Speeds are
converted with a double factor and timestamps truncated to whole epoch
seconds exactly as the jobs do.
"""

from fleetlens.plans.ingest_sql import TYPED_CTE as _CSV_TYPED

# Clean readings, acceleration from the previous reading, and the five flags.
FLAGGED_CTES = """
clean AS (
  SELECT reading_id, VehicleID, "timestamp" AS ts, gps_speed, rpm, received_at,
         CAST(timezone('UTC', "timestamp") AS DATE) AS Date
  FROM readings
  WHERE VehicleID IS NOT NULL AND "timestamp" IS NOT NULL AND gps_speed IS NOT NULL AND rpm IS NOT NULL
    AND NOT isnan(gps_speed) AND NOT isnan(rpm) AND gps_speed >= 0
),
seq AS (
  SELECT *,
         gps_speed * (CAST(1000.0 AS DOUBLE) / CAST(3600.0 AS DOUBLE)) AS mps,
         LAG(gps_speed * (CAST(1000.0 AS DOUBLE) / CAST(3600.0 AS DOUBLE))) OVER w AS prev_mps,
         LAG(ts) OVER w AS prev_ts
  FROM clean
  WINDOW w AS (PARTITION BY VehicleID ORDER BY ts, reading_id, gps_speed, rpm)
),
acc AS (
  SELECT *, CASE WHEN dt > 0 THEN (mps - prev_mps) / dt END AS acceleration
  FROM (SELECT *, CAST(floor(epoch_us(ts) / 1000000.0) AS BIGINT) - CAST(floor(epoch_us(prev_ts) / 1000000.0) AS BIGINT) AS dt FROM seq)
),
flagged AS (
  SELECT *,
         CASE WHEN gps_speed > 80 THEN 1 ELSE 0 END AS OverSpeed,
         CASE WHEN gps_speed < 5 THEN 1 ELSE 0 END AS Idle,
         CASE WHEN rpm > 4000 THEN 1 ELSE 0 END AS HighRPM,
         CASE WHEN acceleration > 2.5 THEN 1 ELSE 0 END AS Harsh_Accel,
         CASE WHEN acceleration < -2.5 THEN 1 ELSE 0 END AS Harsh_Brake
  FROM acc
),
sdaily AS (
  SELECT VehicleID, Date,
         CAST(sum(OverSpeed) AS BIGINT) AS OverSpeed_Count, CAST(sum(Idle) AS BIGINT) AS Idle_Count,
         CAST(sum(HighRPM) AS BIGINT) AS HighRPM_Count, CAST(sum(Harsh_Accel) AS BIGINT) AS Harsh_Accel_Count,
         CAST(sum(Harsh_Brake) AS BIGINT) AS Harsh_Brake_Count, CAST(count(*) AS BIGINT) AS Records
  FROM flagged GROUP BY VehicleID, Date
),
ssum AS (
  SELECT VehicleID,
         CAST(sum(OverSpeed_Count) AS BIGINT) AS OverSpeed_Count, CAST(sum(Idle_Count) AS BIGINT) AS Idle_Count,
         CAST(sum(HighRPM_Count) AS BIGINT) AS HighRPM_Count, CAST(sum(Harsh_Accel_Count) AS BIGINT) AS Harsh_Accel_Count,
         CAST(sum(Harsh_Brake_Count) AS BIGINT) AS Harsh_Brake_Count, CAST(sum(Records) AS BIGINT) AS Total_Records
  FROM sdaily GROUP BY VehicleID
),
scored AS (
  SELECT *, round_even(least(greatest(100.0 - (3.0 * (OverSpeed_Count / R) + 4.0 * (Harsh_Accel_Count / R)
             + 4.5 * (Harsh_Brake_Count / R) + 2.0 * (HighRPM_Count / R) + 0.8 * (Idle_Count / R)) * 20.0, 0.0), 100.0) * 100, 0) / 100
             AS Safety_Score
  FROM (SELECT *, CASE WHEN Total_Records = 0 THEN 1 ELSE Total_Records END AS R FROM ssum)
)
"""


def _with(body: str) -> str:
    return "WITH " + FLAGGED_CTES.strip() + "\n" + body.strip()


CLEAN_READINGS = _with(
    'SELECT reading_id, VehicleID, ts AS "timestamp", Date, gps_speed, rpm, received_at FROM clean'
)
PREVIOUS_READING = _with(
    'SELECT reading_id, VehicleID, ts AS "timestamp", mps AS speed_mps, prev_mps AS prev_speed_mps, '
    "prev_ts AS prev_timestamp FROM seq"
)
DERIVE_ACCELERATION = _with(
    'SELECT reading_id, VehicleID, ts AS "timestamp", gps_speed, rpm, acceleration FROM acc'
)
FLAG_EVENTS = _with(
    'SELECT reading_id, VehicleID, ts AS "timestamp", Date, gps_speed, rpm, acceleration, '
    "OverSpeed, Idle, HighRPM, Harsh_Accel, Harsh_Brake FROM flagged"
)
DAILY_SUMMARY = _with(
    "SELECT VehicleID, Date, avg(gps_speed) AS Avg_Speed, max(gps_speed) AS Max_Speed, avg(rpm) AS Avg_RPM, "
    "max(rpm) AS Max_RPM, CAST(count(*) AS BIGINT) AS Records FROM clean GROUP BY VehicleID, Date"
)
SAFETY_DAILY = _with("SELECT * FROM sdaily")
SAFETY_SUMMARY = _with("SELECT * FROM ssum")
SCORE_SAFETY = _with(
    "SELECT VehicleID, OverSpeed_Count, Idle_Count, HighRPM_Count, Harsh_Accel_Count, Harsh_Brake_Count, "
    "Total_Records, CAST(R AS BIGINT) AS Records, Safety_Score FROM scored"
)
TOP_RISKY = _with(
    "SELECT CAST(row_number() OVER (ORDER BY Safety_Score, VehicleID) AS INTEGER) AS rank, VehicleID, Safety_Score, "
    "Total_Records FROM scored ORDER BY Safety_Score, VehicleID LIMIT 10"
)
SAFETY_RANKING = _with(
    "SELECT row_number() OVER (ORDER BY Safety_Score, VehicleID) AS position, VehicleID, Safety_Score FROM scored "
    "ORDER BY position"
)
SCORE_PERCENTILE_RANK = _with(
    "SELECT VehicleID, Safety_Score, CASE WHEN count(*) OVER () > 1 THEN "
    "(rank() OVER (ORDER BY Safety_Score) - 1) / (count(*) OVER () - 1) ELSE 0.0 END AS pct_rank FROM scored"
)
PENALTY_BREAKDOWN = _with(
    """
SELECT VehicleID, Event, Count, Count / R AS rate, weight, 20.0 * weight * (Count / R) AS points FROM (
  SELECT VehicleID, R, 'OverSpeed' AS Event, OverSpeed_Count AS Count, 3.0 AS weight FROM scored UNION ALL
  SELECT VehicleID, R, 'Idle', Idle_Count, 0.8 FROM scored UNION ALL
  SELECT VehicleID, R, 'HighRPM', HighRPM_Count, 2.0 FROM scored UNION ALL
  SELECT VehicleID, R, 'Harsh_Accel', Harsh_Accel_Count, 4.0 FROM scored UNION ALL
  SELECT VehicleID, R, 'Harsh_Brake', Harsh_Brake_Count, 4.5 FROM scored)
"""
)

_DAILY_SCORED = """
dscored AS (
  SELECT *, round_even(least(greatest(100.0 - (3.0 * (OverSpeed_Count / R) + 4.0 * (Harsh_Accel_Count / R)
             + 4.5 * (Harsh_Brake_Count / R) + 2.0 * (HighRPM_Count / R) + 0.8 * (Idle_Count / R)) * 20.0, 0.0), 100.0) * 100, 0) / 100
             AS Safety_Score
  FROM (SELECT *, CASE WHEN Records = 0 THEN 1 ELSE Records END AS R FROM sdaily)
)
"""
DAILY_SAFETY_SCORES = _with(
    ", " + _DAILY_SCORED.strip() + "\nSELECT VehicleID, Date, OverSpeed_Count, Idle_Count, HighRPM_Count, "
    "Harsh_Accel_Count, Harsh_Brake_Count, Records, Safety_Score FROM dscored"
)
DAILY_WORST_VEHICLE = _with(
    ", " + _DAILY_SCORED.strip() + """
SELECT Date, VehicleID, Safety_Score, tied_vehicles, Records FROM (
  SELECT Date, VehicleID, Safety_Score, Records,
         row_number() OVER (PARTITION BY Date ORDER BY Safety_Score, VehicleID) AS rn,
         count(*) OVER (PARTITION BY Date, Safety_Score) AS tied_vehicles
  FROM dscored) WHERE rn = 1
"""
)
WEEKLY_SAFETY_SCORES = _with(
    """
SELECT VehicleID, week_start, OverSpeed_Count, Idle_Count, HighRPM_Count, Harsh_Accel_Count, Harsh_Brake_Count,
       Records, round_even(least(greatest(100.0 - (3.0 * (OverSpeed_Count / R) + 4.0 * (Harsh_Accel_Count / R)
           + 4.5 * (Harsh_Brake_Count / R) + 2.0 * (HighRPM_Count / R) + 0.8 * (Idle_Count / R)) * 20.0, 0.0), 100.0) * 100, 0) / 100
           AS Safety_Score
FROM (
  SELECT VehicleID, CAST(date_trunc('week', Date) AS DATE) AS week_start,
         CAST(sum(OverSpeed) AS BIGINT) AS OverSpeed_Count, CAST(sum(Idle) AS BIGINT) AS Idle_Count,
         CAST(sum(HighRPM) AS BIGINT) AS HighRPM_Count, CAST(sum(Harsh_Accel) AS BIGINT) AS Harsh_Accel_Count,
         CAST(sum(Harsh_Brake) AS BIGINT) AS Harsh_Brake_Count, CAST(count(*) AS BIGINT) AS Records,
         count(*) AS R
  FROM flagged GROUP BY VehicleID, CAST(date_trunc('week', Date) AS DATE))
"""
)
EVENTS_OVER_TIME = _with(
    "SELECT Date, CAST(sum(OverSpeed_Count) AS BIGINT) AS OverSpeed_Count, CAST(sum(Harsh_Accel_Count) AS BIGINT) "
    "AS Harsh_Accel_Count, CAST(sum(Harsh_Brake_Count) AS BIGINT) AS Harsh_Brake_Count FROM sdaily GROUP BY Date ORDER BY Date"
)
FLEET_DAILY_KPIS = _with(
    "SELECT Date, CAST(count(DISTINCT VehicleID) AS BIGINT) AS active_vehicles, CAST(count(*) AS BIGINT) AS readings, "
    "avg(gps_speed) AS avg_speed, sum(OverSpeed) / count(*) AS overspeed_share, sum(Idle) / count(*) AS idle_share, "
    "sum(HighRPM) / count(*) AS high_rpm_share, sum(Harsh_Accel) / count(*) AS harsh_accel_share, "
    "sum(Harsh_Brake) / count(*) AS harsh_brake_share FROM flagged GROUP BY Date"
)
VEHICLE_ACTIVITY = _with(
    'SELECT VehicleID, min(ts) AS first_seen, max(ts) AS last_seen, CAST(count(DISTINCT Date) AS BIGINT) AS active_days, '
    "CAST(count(*) AS BIGINT) AS readings, count(*) / count(DISTINCT Date) AS avg_per_day FROM clean GROUP BY VehicleID"
)
HOURLY_EVENT_COUNTS = _with(
    "SELECT VehicleID, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, CAST(count(*) AS BIGINT) AS readings, "
    "CAST(count(*) FILTER (WHERE gps_speed > 80) AS BIGINT) AS overspeed, CAST(count(*) FILTER (WHERE gps_speed < 5) AS BIGINT) AS idle, "
    "CAST(count(*) FILTER (WHERE rpm > 4000) AS BIGINT) AS high_rpm FROM clean GROUP BY 1, 2"
)
SLIDING_OVERSPEED_SHARE = _with(
    """
SELECT VehicleID, window_start, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE gps_speed > 80) AS BIGINT) AS overspeed,
       count(*) FILTER (WHERE gps_speed > 80) / count(*) AS share
FROM (SELECT VehicleID, gps_speed, time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL 15 MINUTE * k AS window_start
      FROM clean, range(0, 4) AS t(k))
GROUP BY VehicleID, window_start
"""
)
EVENT_COMPARISON = _with(
    """
SELECT VehicleID, 'OverSpeed_Count' AS Event, OverSpeed_Count AS Count FROM ssum UNION ALL
SELECT VehicleID, 'Idle_Count', Idle_Count FROM ssum UNION ALL
SELECT VehicleID, 'HighRPM_Count', HighRPM_Count FROM ssum UNION ALL
SELECT VehicleID, 'Harsh_Accel_Count', Harsh_Accel_Count FROM ssum UNION ALL
SELECT VehicleID, 'Harsh_Brake_Count', Harsh_Brake_Count FROM ssum
"""
)
FLEET_OVERVIEW = _with(
    "SELECT (SELECT CAST(count(DISTINCT VehicleID) AS BIGINT) FROM sdaily) AS vehicles, "
    "(SELECT CAST(count(*) AS BIGINT) FROM sdaily) AS vehicle_days, "
    "(SELECT round_even(avg(Safety_Score) * 100, 0) / 100 FROM scored) AS avg_score"
)

# Risk labels: the optimal split of the distinct scores into min(3, d) contiguous
# groups (least total squared deviation), found by trying every pair of cuts.
RISK_CTES = """
, h AS (SELECT Safety_Score AS s, CAST(count(*) AS DOUBLE) AS n FROM scored GROUP BY 1),
p AS (SELECT s, sum(n) OVER (ORDER BY s) AS cw, sum(n * s) OVER (ORDER BY s) AS c1,
             sum(n * s * s) OVER (ORDER BY s) AS c2 FROM h),
tot AS (SELECT sum(n) AS W, sum(n * s) AS S1, sum(n * s * s) AS S2, count(*) AS d, max(s) AS smax FROM h),
cand AS (
  SELECT a.s AS cut1, b.s AS cut2,
         (a.c2 - a.c1 * a.c1 / a.cw) + ((b.c2 - a.c2) - (b.c1 - a.c1) * (b.c1 - a.c1) / (b.cw - a.cw))
         + ((tot.S2 - b.c2) - (tot.S1 - b.c1) * (tot.S1 - b.c1) / (tot.W - b.cw)) AS sse
  FROM p a, p b, tot WHERE a.s < b.s AND b.s < tot.smax
),
cuts AS (
  SELECT CASE WHEN (SELECT d FROM tot) >= 3 THEN (SELECT cut1 FROM cand ORDER BY sse, cut1, cut2 LIMIT 1)
              WHEN (SELECT d FROM tot) = 2 THEN (SELECT min(s) FROM h) END AS cut1,
         CASE WHEN (SELECT d FROM tot) >= 3 THEN (SELECT cut2 FROM cand ORDER BY sse, cut1, cut2 LIMIT 1) END AS cut2
),
labelled AS (
  SELECT scored.*, CAST(CASE WHEN cut1 IS NULL THEN 0 WHEN Safety_Score <= cut1 THEN 0
                             WHEN cut2 IS NULL OR Safety_Score <= cut2 THEN 1 ELSE 2 END AS INTEGER) AS Risk_Cluster
  FROM scored, cuts
),
risk AS (
  SELECT *, CASE WHEN (SELECT count(*) FROM scored) = 1 THEN 'Unknown'
                 ELSE ['High Risk', 'Medium Risk', 'Low Risk'][Risk_Cluster + 1] END AS Risk_Label
  FROM labelled
)
"""

RISK_BUCKETS = _with(RISK_CTES + "SELECT VehicleID, Safety_Score, Risk_Cluster, Risk_Label FROM risk")
CLUSTER_MEAN_SCORES = _with(
    RISK_CTES
    + "SELECT Risk_Cluster, Risk_Label, CAST(count(*) AS BIGINT) AS vehicles, avg(Safety_Score) AS mean_score "
    "FROM risk GROUP BY Risk_Cluster, Risk_Label"
)
RISK_DISTRIBUTION = _with(
    RISK_CTES
    + "SELECT Risk_Label, CAST(count(*) AS BIGINT) AS vehicles, "
    "round_even(100.0 * count(*) / (SELECT count(*) FROM risk) * 10, 0) / 10 AS pct FROM risk GROUP BY Risk_Label "
    "ORDER BY vehicles DESC, Risk_Label"
)
LABELLED_SUMMARY = _with(
    RISK_CTES
    + "SELECT VehicleID, OverSpeed_Count, Idle_Count, HighRPM_Count, Harsh_Accel_Count, Harsh_Brake_Count, "
    "Total_Records, CAST(R AS BIGINT) AS Records, Safety_Score, Risk_Cluster, Risk_Label FROM risk"
)

# The same job over raw gateway CSV lines: lines parsed as the CSV ingest does,
# readings ordered by device time, then file and line.

_CSV_CLEAN = _CSV_TYPED.strip() + """,
clean AS (
  SELECT file_name, line_no, VehicleID, ts, gps_speed, rpm, CAST(ts AS DATE) AS Date FROM checked WHERE reason IS NULL
),"""
_CSV_FLAGGED = FLAGGED_CTES.strip()
_CSV_FLAGGED = _CSV_CLEAN + "\n" + _CSV_FLAGGED[_CSV_FLAGGED.index("seq AS ("):]
_CSV_FLAGGED = _CSV_FLAGGED.replace("ORDER BY ts, reading_id, gps_speed, rpm", "ORDER BY ts, file_name, line_no")
CSV_LABELLED_SUMMARY = "WITH " + _CSV_FLAGGED + "\n" + RISK_CTES.strip() + """
SELECT VehicleID, OverSpeed_Count, Idle_Count, HighRPM_Count, Harsh_Accel_Count, Harsh_Brake_Count,
       Total_Records, CAST(R AS BIGINT) AS Records, Safety_Score, Risk_Cluster, Risk_Label FROM risk"""
