"""DuckDB SQL stating what the fleet review jobs return."""

from fleetlens.plans.safety_sql import FLAGGED_CTES, RISK_CTES, WEEKLY_SAFETY_SCORES
from fleetlens.plans.sessions_sql import EVENT_EPISODES, TRIP_SESSIONS

WEEKLY_RISK_CHANGES = f"""WITH scored AS (
  SELECT VehicleID, week_start, Safety_Score FROM ({WEEKLY_SAFETY_SCORES}) WHERE year(week_start + 3) <> 1970
) {RISK_CTES}
SELECT a.VehicleID, a.week_start, a.Safety_Score, a.Risk_Label, b.Safety_Score AS Previous_Score, b.Risk_Label AS Previous_Label,
       CASE WHEN b.VehicleID IS NULL THEN 'New' WHEN a.Risk_Cluster < b.Risk_Cluster THEN 'Riskier'
            WHEN a.Risk_Cluster > b.Risk_Cluster THEN 'Safer' ELSE 'Same' END AS Change
FROM risk a LEFT JOIN risk b ON a.VehicleID = b.VehicleID AND b.week_start = a.week_start - 7
"""

UNSAFE_DRIVING_EXPOSURE = f"""WITH {FLAGGED_CTES.strip()},
steps AS (
  SELECT VehicleID, gps_speed, OverSpeed, Idle, HighRPM, Harsh_Accel, Harsh_Brake,
         CAST(floor(epoch_us(lead(ts) OVER w) / 1000000.0) AS BIGINT) - CAST(floor(epoch_us(ts) / 1000000.0) AS BIGINT) AS gap
  FROM flagged WINDOW w AS (PARTITION BY VehicleID ORDER BY ts, reading_id, gps_speed, rpm, acceleration IS NULL)
),
events AS (
  SELECT VehicleID, gps_speed, CASE WHEN gap BETWEEN 1 AND 60 THEN gap END AS gap, unnest(['OverSpeed', 'Idle', 'HighRPM', 'Harsh_Accel', 'Harsh_Brake']) AS Event,
         unnest([OverSpeed, Idle, HighRPM, Harsh_Accel, Harsh_Brake]) AS flag
  FROM steps
),
sums AS (
  SELECT VehicleID, Event, coalesce(sum(gps_speed * gap / 3600.0), 0.0) AS distance_km, CAST(coalesce(sum(gap), 0) AS BIGINT) AS seconds,
         CAST(coalesce(sum(gap) FILTER (WHERE flag = 1), 0) AS BIGINT) AS event_seconds
  FROM events GROUP BY VehicleID, Event
),
counts AS (SELECT VehicleID, Event, count(*) AS n FROM ({EVENT_EPISODES}) GROUP BY VehicleID, Event)
SELECT VehicleID, Event, CAST(coalesce(n, 0) AS BIGINT) AS episodes, distance_km, seconds, event_seconds,
       CASE WHEN distance_km > 0 THEN 100.0 * coalesce(n, 0) / distance_km END AS per_100_km,
       CASE WHEN seconds > 0 THEN event_seconds / seconds END AS time_share
FROM sums LEFT JOIN counts USING (VehicleID, Event)
"""

# Every vehicle compared with every other.
PEER_SAFETY_COMPARISON = f"""WITH {FLAGGED_CTES.strip()},
means AS (SELECT VehicleID, avg(gps_speed) AS Avg_Speed, avg(rpm) AS Avg_RPM FROM clean GROUP BY VehicleID),
spread AS (SELECT stddev_pop(Avg_Speed) AS sd_speed, stddev_pop(Avg_RPM) AS sd_rpm FROM means),
vehicles AS (
  SELECT VehicleID, Avg_Speed, Avg_RPM, Safety_Score, CASE WHEN sd_speed > 0 THEN Avg_Speed / sd_speed ELSE 0 END AS x,
         CASE WHEN sd_rpm > 0 THEN Avg_RPM / sd_rpm ELSE 0 END AS y
  FROM means JOIN scored USING (VehicleID), spread
),
pairs AS (
  SELECT a.VehicleID, b.Safety_Score AS theirs, a.Safety_Score AS own, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS away
  FROM vehicles a JOIN vehicles b ON a.VehicleID <> b.VehicleID
),
ranked AS (SELECT *, nth_value(away, 10) OVER (PARTITION BY VehicleID ORDER BY away ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS tenth FROM pairs),
near AS (
  SELECT VehicleID, count(*) AS peers, avg(theirs) AS Peer_Score, count(*) FILTER (WHERE theirs > own) AS safer_peers
  FROM ranked WHERE tenth IS NULL OR away - tenth < 1e-9 GROUP BY VehicleID
)
SELECT VehicleID, Avg_Speed, Avg_RPM, Safety_Score, CAST(coalesce(peers, 0) AS BIGINT) AS peers, Peer_Score,
       CAST(coalesce(safer_peers, 0) AS BIGINT) AS safer_peers
FROM vehicles LEFT JOIN near USING (VehicleID)
"""

# At the start of each trip, and at midnight, the trips in progress are counted anew.
FLEET_PEAK_USAGE = f"""WITH trips AS (
  SELECT VehicleID, timezone('UTC', trip_start) AS s, timezone('UTC', trip_end) AS e FROM ({TRIP_SESSIONS})
),
days AS (
  SELECT VehicleID, CAST(unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) AS TIMESTAMP) AS day, s, e FROM trips
),
parts AS (SELECT VehicleID, day, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e FROM days),
moments AS (SELECT DISTINCT day, s AS moment FROM parts),
counts AS (
  SELECT m.day, m.moment, count(*) AS n FROM moments m JOIN parts p ON p.day = m.day AND p.s <= m.moment AND m.moment <= p.e GROUP BY m.day, m.moment
),
peaks AS (SELECT day, max(n) AS n, arg_min(moment, (-n, moment)) AS moment FROM counts GROUP BY day)
SELECT CAST(day AS DATE) AS Date, CAST(count(DISTINCT VehicleID) AS BIGINT) AS vehicles_used, CAST(any_value(peaks.n) AS BIGINT) AS peak_vehicles,
       timezone('UTC', any_value(peaks.moment)) AS peak_at, CAST(sum(epoch_us(e) - epoch_us(s)) AS DOUBLE) / 3.6e9 AS vehicle_hours
FROM parts JOIN peaks USING (day) GROUP BY day
"""
