"""DuckDB SQL stating what the CSV ingest jobs return, over a view named raw_feed.

Each time layout is guarded by a regular expression for its exact shape, so
padding and whole-text matching are as strict as in the jobs.
"""

# The ordered time layouts: shape of the trimmed text, then its strptime format.
_LAYOUTS = (
    (r"^\d{4}-\d{4} \d{2}:\d{2}:\d{2}$", "%d%m-%Y %H:%M:%S"),
    (r"^\d{6}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y%m-%d %H:%M:%S"),
    (r"^\d{4}-\d{4}$", "%d%m-%Y"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$", "%m/%d/%Y %H:%M:%S"),
    (r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$", "%Y/%m/%d %H:%M:%S"),
    (r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}$", "%d-%m-%Y %H:%M:%S"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"),
    (r"^\d{2}-\d{2}-\d{4}$", "%d-%m-%Y"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "%Y-%m-%dT%H:%M:%S"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}$", "%Y-%m-%dT%H:%M:%S.%f"),
)

PARSED_TIME = "coalesce(" + ", ".join(
    f"CASE WHEN regexp_matches(trim(timeStamp), '{rx}') THEN try_strptime(trim(timeStamp), '{fmt}') END"
    for rx, fmt in _LAYOUTS
) + ")"

TYPED_CTE = f"""
typed AS (
  SELECT file_name, line_no, deviceID, timeStamp, gps_speed AS speed_text, rpm AS rpm_text,
         nullif(deviceID, '') AS VehicleID,
         CAST({PARSED_TIME} AS TIMESTAMP) AS ts,
         CASE WHEN isnan(TRY_CAST(trim(gps_speed) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(gps_speed) AS DOUBLE) END AS gps_speed,
         CASE WHEN isnan(TRY_CAST(trim(rpm) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(rpm) AS DOUBLE) END AS rpm
  FROM raw_feed
),
checked AS (
  SELECT *, CASE WHEN VehicleID IS NULL THEN 'missing_vehicle' WHEN gps_speed IS NULL THEN 'bad_speed'
                 WHEN rpm IS NULL THEN 'bad_rpm' WHEN ts IS NULL THEN 'bad_timestamp'
                 WHEN gps_speed < 0 THEN 'negative_speed' END AS reason
  FROM typed
)
"""


def _with(body: str) -> str:
    return "WITH " + TYPED_CTE.strip() + "\n" + body.strip()


CSV_INGEST = _with(
    'SELECT file_name, line_no, VehicleID, ts AS "timestamp", CAST(ts AS DATE) AS Date, gps_speed, rpm '
    "FROM checked WHERE reason IS NULL"
)
REJECT_REASONS = _with(
    "SELECT file_name, line_no, reason, deviceID, timeStamp, speed_text AS gps_speed, rpm_text AS rpm "
    "FROM checked WHERE reason IS NOT NULL"
)
NORMALIZE_COLUMNS = (
    "SELECT file_name, line_no, deviceID AS VehicleID, timeStamp AS timestamp_text, gps_speed, rpm FROM raw_feed"
)
PARSE_TIMESTAMPS = _with('SELECT file_name, line_no, timeStamp, ts AS "timestamp", CAST(ts AS DATE) AS Date FROM typed')
FILE_INGEST_AUDIT = _with(
    "SELECT file_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS kept, "
    "CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected, "
    "min(ts) FILTER (WHERE reason IS NULL) AS first_ts, max(ts) FILTER (WHERE reason IS NULL) AS last_ts "
    "FROM checked GROUP BY file_name"
)
INGEST_COUNTS = _with(
    """
SELECT 'readings' AS source, CAST(count(*) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE VehicleID IS NOT NULL AND "timestamp" IS NOT NULL AND gps_speed IS NOT NULL
            AND rpm IS NOT NULL AND NOT isnan(gps_speed) AND NOT isnan(rpm) AND gps_speed >= 0) AS BIGINT) AS rows_kept
FROM readings
UNION ALL
SELECT 'raw_feed', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) FROM checked
"""
)
