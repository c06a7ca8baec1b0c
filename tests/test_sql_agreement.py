"""Each job against the DuckDB SQL that states its result, on the small and the odd tables."""

import os

import pytest

from fleetlens.plans import (
    batch,
    clusters,
    fleet,
    imu,
    imu_sql,
    ingest,
    ingest_sql,
    insights,
    insights_sql,
    monitoring,
    monitoring_sql,
    review,
    review_sql,
    safety,
    safety_sql,
    sessions,
    sessions_sql,
)
from tests.compare import frames_equal
from tests.conftest import duck_for

CASES = [
    (safety.top_risky, safety_sql.TOP_RISKY),
    (safety.clean_readings, safety_sql.CLEAN_READINGS),
    (safety.previous_reading, safety_sql.PREVIOUS_READING),
    (safety.derive_acceleration_job, safety_sql.DERIVE_ACCELERATION),
    (safety.flag_events, safety_sql.FLAG_EVENTS),
    (safety.daily_summary, safety_sql.DAILY_SUMMARY),
    (safety.safety_daily, safety_sql.SAFETY_DAILY),
    (safety.safety_summary, safety_sql.SAFETY_SUMMARY),
    (safety.score_safety, safety_sql.SCORE_SAFETY),
    (safety.safety_ranking, safety_sql.SAFETY_RANKING),
    (safety.score_percentile_rank, safety_sql.SCORE_PERCENTILE_RANK),
    (safety.penalty_breakdown, safety_sql.PENALTY_BREAKDOWN),
    (safety.daily_safety_scores, safety_sql.DAILY_SAFETY_SCORES),
    (safety.weekly_safety_scores, safety_sql.WEEKLY_SAFETY_SCORES),
    (safety.daily_worst_vehicle, safety_sql.DAILY_WORST_VEHICLE),
    (safety.events_over_time, safety_sql.EVENTS_OVER_TIME),
    (safety.fleet_daily_kpis, safety_sql.FLEET_DAILY_KPIS),
    (safety.vehicle_activity, safety_sql.VEHICLE_ACTIVITY),
    (safety.hourly_event_counts, safety_sql.HOURLY_EVENT_COUNTS),
    (safety.sliding_overspeed_share, safety_sql.SLIDING_OVERSPEED_SHARE),
    (safety.event_comparison, safety_sql.EVENT_COMPARISON),
    (safety.fleet_overview, safety_sql.FLEET_OVERVIEW),
    (ingest.csv_ingest, ingest_sql.CSV_INGEST),
    (ingest.reject_reasons, ingest_sql.REJECT_REASONS),
    (ingest.normalize_columns, ingest_sql.NORMALIZE_COLUMNS),
    (ingest.ingest_counts, ingest_sql.INGEST_COUNTS),
    (ingest.file_ingest_audit, ingest_sql.FILE_INGEST_AUDIT),
    (insights.list_vehicles, insights_sql.LIST_VEHICLES),
    (insights.speed_trend, insights_sql.SPEED_TREND),
    (insights.leading_speed_trends, insights_sql.LEADING_SPEED_TRENDS),
    (insights.correlation_matrix, insights_sql.CORRELATION_MATRIX),
    (insights.correlation_by_vehicle, insights_sql.CORRELATION_BY_VEHICLE),
    (insights.speed_rpm_histogram, insights_sql.SPEED_RPM_HISTOGRAM),
    (insights.timestamp_ties, insights_sql.TIMESTAMP_TIES),
    (insights.late_arrival_counts, insights_sql.LATE_ARRIVAL_COUNTS),
    (insights.dedupe_readings, insights_sql.DEDUPE_READINGS),
    (clusters.standardize_features, insights_sql.STANDARDIZE_FEATURES),
    (clusters.risk_buckets, safety_sql.RISK_BUCKETS),
    (clusters.cluster_mean_scores, safety_sql.CLUSTER_MEAN_SCORES),
    (clusters.risk_distribution, safety_sql.RISK_DISTRIBUTION),
    (sessions.event_episodes, sessions_sql.EVENT_EPISODES),
    (sessions.trip_sessions, sessions_sql.TRIP_SESSIONS),
    (sessions.daily_distance, sessions_sql.DAILY_DISTANCE),
    (sessions.vehicle_day_report, sessions_sql.VEHICLE_DAY_REPORT),
    (imu.supplied_acceleration, imu_sql.SUPPLIED_ACCELERATION),
    (imu.imu_safety_report, imu_sql.IMU_SAFETY_REPORT),
    (imu.accel_agreement, imu_sql.ACCEL_AGREEMENT),
    (batch.fleet_safety_from_readings, safety_sql.LABELLED_SUMMARY),
    (batch.fleet_safety_report, safety_sql.CSV_LABELLED_SUMMARY),
    (monitoring.published_vs_final_scores, monitoring_sql.PUBLISHED_VS_FINAL_SCORES),
    (monitoring.engine_rpm_drift, monitoring_sql.ENGINE_RPM_DRIFT),
    (monitoring.score_reliability, monitoring_sql.SCORE_RELIABILITY),
    (monitoring.vehicle_day_distance_vs_speed, monitoring_sql.VEHICLE_DAY_DISTANCE_VS_SPEED),
    (fleet.whole_fleet_safety_report, monitoring_sql.WHOLE_FLEET_SAFETY_REPORT),
    (review.weekly_risk_changes, review_sql.WEEKLY_RISK_CHANGES),
    (review.unsafe_driving_exposure, review_sql.UNSAFE_DRIVING_EXPOSURE),
    (review.peer_safety_comparison, review_sql.PEER_SAFETY_COMPARISON),
    (review.fleet_peak_usage, review_sql.FLEET_PEAK_USAGE),
    (batch.report_roundtrip, safety_sql.DAILY_SUMMARY),
]


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


# Where copies of a message tie on arrival time but differ (the odd tables have
# such made-up rows), any copy is a right answer; compare only these columns.
TIE_COLUMNS = {"dedupe_readings": ["reading_id", "received_at"]}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    for folder in _folders(data_dir):
        got = job(spark, folder).toPandas()
        want = duck_for(folder).sql(sql).df()
        cols = TIE_COLUMNS.get(job.__name__)
        if cols:
            got, want = got[cols], want[cols]
        problem = frames_equal(got, want, rel=1e-7, abs_tol=1e-7)
        assert problem is None, f"{folder}: {problem}"


def test_parse_timestamps_matches_sql(spark, data_dir):
    folder = _folders(data_dir)[0]
    got = ingest.parse_timestamps(spark, folder).toPandas()
    want = duck_for(folder).sql(ingest_sql.PARSE_TIMESTAMPS).df()
    got.columns = want.columns = ["file_name", "line_no", "text", "ts", "Date"]
    assert frames_equal(got, want) is None
